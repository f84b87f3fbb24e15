"""Traverse the `next` links of logged API pages to measure the progress of each pull."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    col,
    collect_list,
    concat,
    count,
    element_at,
    least,
    lit,
    map_from_entries,
    max_by,
    min_by,
    posexplode,
    struct,
    try_element_at,
    when,
)

from docketry.functions.values import total
from docketry.operators.lookups import Lookup
from docketry.operators.ordering import split_hot_groups
from docketry.settings import FederalSettings
from docketry.sources.api_pages import describe_responses
from docketry.storage.scratch import materialize, materialized

CHAIN_KEY = ["pull_id", "court"]


def walk_chains(
    responses: DataFrame,
    max_pages: int = FederalSettings.max_pages,
    pages_per_task: int = 2_000,
) -> DataFrame:
    """Return one row per page visit, up to `max_pages` for each pull and court.

    Traversal starts at the first page and stops when `next` is empty or has no valid response.
    Cycles are followed, as a client would follow them. Chains with more than `pages_per_task` URLs
    are traversed with joins.
    """
    running_total = F.sum("record_count").over(
        Window.partitionBy(*CHAIN_KEY).orderBy("page_no")
    )
    return _walk_chains(_pages_by_url(responses), max_pages, pages_per_task).select(
        *CHAIN_KEY,
        "page_no",
        "response_id",
        "record_count",
        running_total.alias("records_so_far"),
    )


def resume_points(
    responses: DataFrame,
    max_pages: int = FederalSettings.max_pages,
    pages_per_task: int = 2_000,
) -> DataFrame:
    """Return the outcome for each pull and court, and the `resume_url` to restart from.

    The outcome is 'not_started', 'complete', 'page_limit' or 'broken'.
    """
    links = _pages_by_url(responses)
    outcome = (
        when(col("pages") == 0, "not_started")
        .when(col("resume_url").isNull(), "complete")
        .when(col("pages") == max_pages, "page_limit")
        .otherwise("broken")
    )
    return (
        _walk_chains(links, max_pages, pages_per_task)
        .unionByName(links.select(*CHAIN_KEY), allowMissingColumns=True)
        .groupBy(*CHAIN_KEY)
        .agg(
            count("page_no").cast("int").alias("pages"),
            total("record_count").alias("records"),
            max_by("next_url", "page_no").alias("resume_url"),
        )
        .select(*CHAIN_KEY, "pages", "records", outcome.alias("outcome"), "resume_url")
    )


def shortfalls(
    responses: DataFrame,
    max_pages: int = FederalSettings.max_pages,
    pages_per_task: int = 2_000,
) -> DataFrame:
    """Compare expected and fetched record counts for each started pull and court.

    `announced` is the total reported on the first page and `reached` is the number fetched. Pages
    revisited in a cycle count once. `missing` is null if no total was reported.
    """
    announced = col("announced")
    reached = col("reached")
    return (
        _walk_chains(_pages_by_url(responses), max_pages, pages_per_task)
        .groupBy(*CHAIN_KEY, "response_id", "record_count", "announced")
        .agg(F.min("page_no").alias("page_no"))
        .groupBy(*CHAIN_KEY)
        .agg(
            min_by("announced", "page_no").alias("announced"),
            F.sum("record_count").alias("reached"),
        )
        .withColumn("missing", announced - least(announced, reached))
    )


def _pages_by_url(responses: DataFrame) -> DataFrame:
    """Return each requested URL with its first valid `page`, or null if there is none."""
    page = struct("response_id", "record_count", "next_url", "announced")
    return materialize(
        describe_responses(responses)
        .groupBy(*CHAIN_KEY, "url")
        .agg(F.min(when(col("record_count").isNotNull(), page)).alias("page"))
    )


def _walk_chains(links: DataFrame, max_pages: int, pages_per_task: int) -> DataFrame:
    pages = links.where(col("page").isNotNull())
    short_chains, long_chains = split_hot_groups(pages, CHAIN_KEY, pages_per_task)
    visits = _walk_collected_chains(short_chains, max_pages)
    if long_chains is not None:
        visits = visits.unionByName(_walk_by_pointer_doubling(long_chains, max_pages))
    return visits.select(*CHAIN_KEY, "page_no", "page.*")


def _first_page() -> Column:
    return F.min(when(~col("url").contains("cursor="), col("page"))).alias("page")


def _walk_collected_chains(pages: DataFrame, max_pages: int) -> DataFrame:
    """Collect each chain into one row and traverse it, using one shuffle regardless of length."""
    chains = pages.groupBy(*CHAIN_KEY).agg(
        _first_page(),
        map_from_entries(collect_list(struct("url", "page"))).alias("by_url"),
    )

    def append_next(path: Column, _: Column) -> Column:
        next_page = try_element_at("by_url", element_at(path, -1)["next_url"])
        return when(next_page.isNull(), path).otherwise(concat(path, array(next_page)))

    path = aggregate(array_repeat(lit(0), max_pages - 1), array("page"), append_next)
    return (
        chains.where(col("page").isNotNull())
        .select(*CHAIN_KEY, posexplode(path).alias("pos", "page"))
        .select(*CHAIN_KEY, (col("pos") + 1).alias("page_no"), "page")
    )


@materialized
def _walk_by_pointer_doubling(pages: DataFrame, max_pages: int) -> DataFrame:
    """Traverse chains of any size in log2(`max_pages`) join iterations.

    `jumps` maps a URL to the page reached `stride` visits after a page that links to it. Each
    iteration doubles both the stride and the number of known visits.
    """

    def follow_links(df: DataFrame, lookup: Lookup) -> DataFrame:
        outgoing = df.withColumn("link", col("page.next_url")).drop("page")
        joined = lookup.extend(outgoing.dropna(subset="link"), *CHAIN_KEY, "link")
        return joined.where(col("page").isNotNull()).drop("link")

    first_pages = (
        pages.groupBy(*CHAIN_KEY).agg(_first_page()).where(col("page").isNotNull())
    )
    visits = first_pages.withColumn("page_no", lit(1))
    jumps, stride = pages, 1
    while stride < max_pages:
        with Lookup(jumps, *CHAIN_KEY, "url") as lookup:
            advanced = follow_links(visits, lookup).withColumn(
                "page_no", col("page_no") + stride
            )
            visits = materialize(
                visits.unionByName(advanced.where(col("page_no") <= max_pages))
            )
            stride *= 2
            if stride < max_pages:
                jumps = materialize(follow_links(lookup.table, lookup))
    return visits
