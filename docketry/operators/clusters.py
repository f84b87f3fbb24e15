"""K-means clustering of courts by the distribution of their cases across decades."""

import json

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    avg,
    coalesce,
    col,
    collect_list,
    from_json,
    get,
    lit,
    map_from_entries,
    posexplode,
    sqrt,
    struct,
    transform,
    try_element_at,
    zip_with,
)

from docketry.functions.dates import FIRST_REPORTED_YEAR, LAST_PLAUSIBLE_YEAR, decade
from docketry.operators.trends import COURT_KEY, court_years
from docketry.storage.scratch import ScratchTable, materialize

_DECADES = list(range(FIRST_REPORTED_YEAR // 10 * 10, LAST_PLAUSIBLE_YEAR + 1, 10))


def cluster_courts(cases: DataFrame, k: int = 5, tolerance: float = 0.002) -> DataFrame:
    """Return each court's `cluster_no` and its `distance` from that cluster's mean profile.

    A profile is the share of a court's cases in each decade. No cluster is empty, so there are
    fewer than `k` only if there are fewer distinct profiles. K-means stops once no centroid moves
    by more than `tolerance`; no other centroid is then closer by more than twice that amount.
    """
    courts = materialize(_court_profiles(cases))
    centroids, means = _k_means(courts, k, tolerance)
    distance = sqrt(_squared_distance(get(_centroids_to_column(means), "cluster_no")))
    assigned = courts.withColumn(
        "cluster_no", _nearest_centroid(centroids)["cluster_no"]
    )
    return assigned.select(
        *COURT_KEY, "case_count", "cluster_no", distance.alias("distance")
    )


def _court_profiles(cases: DataFrame) -> DataFrame:
    def share(decade_start: Column) -> Column:
        return coalesce(try_element_at("counts", decade_start), lit(0)) / col(
            "case_count"
        )

    return (
        court_years(cases)
        .groupBy(*COURT_KEY, decade().cast("int").alias("decade"))
        .agg(F.sum("case_count").alias("cases"))
        .groupBy(*COURT_KEY)
        .agg(
            F.sum("cases").alias("case_count"),
            map_from_entries(collect_list(struct("decade", "cases"))).alias("counts"),
        )
        .select(
            *COURT_KEY, "case_count", transform(lit(_DECADES), share).alias("profile")
        )
    )


def _k_means(
    courts: DataFrame, k: int, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Run k-means and return the centroids used for assignment and the resulting cluster means.

    MLlib's k-means is not used because its result depends on partitioning and may contain empty
    clusters. Each iteration here is one aggregation, and only the centroids are collected.
    """
    centroids = _init_centroids(courts, k)
    while len(centroids):
        nearest = _nearest_centroid(centroids)
        shares = courts.select(
            nearest["cluster_no"].alias("cluster_no"), "profile"
        ).select("cluster_no", posexplode("profile").alias("axis", "share"))
        # Decimal sums are order-independent, which keeps the result deterministic.
        mean = avg(col("share").cast("decimal(13,12)")).cast("double")
        means = np.full(centroids.shape, np.nan)
        for cluster_no, axis, value in (
            shares.groupBy("cluster_no", "axis").agg(mean).collect()
        ):
            means[cluster_no, axis] = value
        is_empty = np.isnan(means[:, 0])
        if is_empty.any():
            farthest = courts.orderBy(nearest["squared"].desc(), "profile").first()
            centroids[is_empty.argmax()] = farthest.profile
        elif np.linalg.norm(means - centroids, axis=1).max() <= tolerance:
            return centroids, means
        else:
            centroids = means
    return centroids, centroids


def _init_centroids(courts: DataFrame, k: int) -> np.ndarray:
    """Pick initial centroids greedily, each time taking the profile with the highest total cost."""
    centroids = np.empty((0, len(_DECADES)))
    with ScratchTable(courts.groupBy("profile").count()) as profiles:
        while len(centroids) < k:
            cost = col("count") * (
                _nearest_centroid(centroids)["squared"] if len(centroids) else 1
            )
            candidate = profiles.select(
                F.max(struct(cost.alias("cost"), "profile"))
            ).first()[0]
            if not candidate or not candidate.cost:
                break
            centroids = np.vstack([centroids, candidate.profile])
    return centroids


def _centroids_to_column(centroids: np.ndarray) -> Column:
    return from_json(lit(json.dumps(centroids.tolist())), "array<array<double>>")


def _squared_distance(centroid: Column) -> Column:
    squares = zip_with(
        "profile", centroid, lambda share, mean: (share - mean) * (share - mean)
    )
    return aggregate(squares, lit(0.0), lambda acc, x: acc + x)


def _nearest_centroid(centroids: np.ndarray) -> Column:
    """Return the `squared` distance and `cluster_no` of the centroid nearest to a row's profile."""

    def to_candidate(centroid: Column, index: Column) -> Column:
        return struct(
            _squared_distance(centroid).alias("squared"), index.alias("cluster_no")
        )

    return array_min(transform(_centroids_to_column(centroids), to_candidate))
