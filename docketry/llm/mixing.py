"""Mix sources to target weights using capped water-filling.

Each source is allocated a share of the budget proportional to its weight, capped at `max_epochs`
times its size; any excess is redistributed to the other sources. All documents in a source are
then repeated for a whole number of epochs, and the remainder is a prefix of their seeded shuffle.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    floor,
    get,
    isnull,
    least,
    lit,
    try_divide,
    when,
    xxhash64,
)

from docketry.llm.frames import pack_rows, with_running_totals
from docketry.llm.tasks import map_texts
from docketry.llm.words import NON_SPACE, split_words
from docketry.operators.lookups import Lookup
from docketry.operators.ordering import number_rows
from docketry.operators.workspace import Workspace


@dataclass(frozen=True)
class MixPlan:
    """Defines each document's repeat count, stored per source to avoid shuffling the texts.

    `sources` holds `source_size`, `target`, the number of full `epochs`, and `last_draw`, the
    largest shuffle key in the source that gets one extra repeat.
    """

    sources: Lookup
    seed: int

    def with_repeats(self, docs: DataFrame) -> DataFrame:
        """Add `source_size`, `target` and `repeats`, replacing any columns with those names."""
        added_cols = ("source_size", "target", "repeats")
        return self._planned(docs.drop(*added_cols)).select("row.*", *added_cols)

    def apply(self, docs: DataFrame) -> DataFrame:
        """Repeat each row the planned number of times, leaving its columns unchanged."""
        copies = explode(array_repeat(lit(0), "repeats"))
        return self._planned(docs).select("row", copies).select("row.*")

    def _planned(self, docs: DataFrame) -> DataFrame:
        joined = self.sources.extend(pack_rows(docs, "source", _shuffle_key(self.seed)))
        extra_repeat = when(col("draw") <= col("last_draw"), 1).otherwise(0)
        return joined.withColumn("repeats", coalesce("epochs", lit(0)) + extra_repeat)


def word_count(text: Column | str = "text") -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""

    def count_words(texts: pa.Array) -> pa.Array:
        return pa.array(np.diff(split_words(texts, NON_SPACE, lower=False).offsets))

    return map_texts(text, count_words, "long")


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return (`source`, `weight`), repeating `cycle` over sources in code point order, null last."""
    sources = docs.select(isnull("source").alias("is_unnamed"), "source").distinct()
    numbered = number_rows(sources, sources.columns, "number")
    index = ((col("number") - 1) % len(cycle)).cast("int")
    return numbered.select(
        "source", get(lit(list(map(float, cycle))), index).alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    *,
    budget: float | None = None,
    max_epochs: float = 3,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `docs` (`doc_id`, `source`) according to `weights` (`source`, `weight`).

    `size` is a row's integer size, such as its `word_count`; null counts as 0. `budget` uses the
    same unit and defaults to the total corpus size. Each source's output is within half a document
    of its target. If the budget exceeds the sum of the caps, every source is sampled to its cap.

    Null is treated as a regular source. Sources with no positive weight or with size 0 contribute
    nothing, and multiple weights for a source are summed. Rows with the same source and id (null
    included) get the same repeat count. The plan depends on `seed`, not row order or partitioning.
    """
    sizes = docs.select(
        "source", _shuffle_key(seed), coalesce(size, lit(0)).alias("size")
    )
    weights = (
        weights.where("weight > 0")
        .groupBy("source")
        .agg(F.sum("weight").alias("weight"))
    )
    with Workspace() as ws:
        sizes_by_key = ws.table(
            sizes.groupBy("source", "draw").agg(F.sum("size").alias("size"))
        )
        shuffled = with_running_totals(
            sizes_by_key, ["source", "draw"], start=col("size")
        )
        sources = shuffled.groupBy("source").agg(
            F.sum("size").alias("source_size"), F.min("start").alias("source_start")
        )
        sources = ws.table(ws.lookup(weights, "source").extend(sources))
        targets = sources.withColumn(
            "target", _water_fill_targets(sources, budget, max_epochs)
        )
        epochs = floor(try_divide("target", "source_size")).cast("int")
        targets = ws.lookup(targets.withColumn("epochs", epochs), "source")

        remainder = col("target") - col("epochs") * col("source_size")
        midpoint = col("start") - col("source_start") + col("size") / 2
        cutoff_key = F.max(when(midpoint < remainder, col("draw"))).alias("last_draw")
        by_source = targets.extend(shuffled).groupBy(
            "source", "source_size", "target", "epochs"
        )
        return MixPlan(Lookup(by_source.agg(cutoff_key), "source"), seed)


def _shuffle_key(seed: int) -> Column:
    """Return a document's sort key for the seeded shuffle."""
    return xxhash64(lit(seed), "doc_id").alias("draw")


def _water_fill_targets(
    sources: DataFrame, budget: float | None, max_epochs: float
) -> Column:
    """Compute each source's target size: its weight times a common water level, up to its cap.

    Each iteration clamps the sources that exceed their cap and raises the level for the rest.
    """
    cap = col("source_size") * float(max_epochs)
    weight = col("weight").cast("double")
    if budget is None:
        budget = sources.agg(F.sum("source_size")).first()[0] or 0
    level = 0.0
    while True:
        is_capped = cap <= weight * level
        capped_size, active_weight = sources.agg(
            F.sum(when(is_capped, cap)), F.sum(when(~is_capped, weight))
        ).first()
        next_level = (
            (budget - (capped_size or 0)) / active_weight if active_weight else math.inf
        )
        if next_level <= level:
            return when(weight.isNotNull(), least(cap, weight * level)).otherwise(0.0)
        level = next_level
