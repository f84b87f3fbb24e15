"""Size-limited sampling of labelled texts for classifier training."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    xxhash64,
)

from docketry.storage.scratch import ScratchTable

# Default limits for the training sample, which is the only data collected to the driver.
ROWS_PER_LABEL = 3_000
SAMPLE_BYTES = 32 << 20


class Sample(NamedTuple):
    """Texts in a seeded random order, with labels of 0 or 1."""

    texts: pa.Array
    labels: np.ndarray


def is_held_out(id_column: str = "doc_id", folds: int = 5) -> Column:
    """Return whether a document is in the holdout fold, based on the CRC32 of its id."""
    return crc32(col(id_column).cast("string")) % folds == 0


def labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str,
    *,
    rows_per_label: int = ROWS_PER_LABEL,
    max_bytes: int = SAMPLE_BYTES,
    seed: int = 0,
) -> Sample:
    """Sample full texts and their labels, up to `rows_per_label` per class and `max_bytes` total.

    Sampling is stratified by label so that a rare class is well represented. Documents are selected
    by a seeded hash of their id, so the result is independent of row order and partitioning.

    Null ids and labels other than 0 and 1 are excluded, and null text is treated as empty. Rows
    are deduplicated by id, keeping the maximum label and the lexicographically smallest text.
    """
    sort_keys = [xxhash64("doc_id", lit(seed)), "doc_id"]
    valid_labels = labels.where(col(label_column).cast("double").isin(0, 1)).groupBy(
        "doc_id"
    )
    valid_labels = valid_labels.agg(F.max(col(label_column).cast("int")).alias("label"))
    matched_labels = valid_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    negatives, positives = (
        matched_labels.where(col("label") == value)
        .orderBy(*sort_keys)
        .limit(rows_per_label)
        for value in (0, 1)
    )
    sampled_labels = broadcast(negatives.union(positives))
    texts = docs.select(
        "doc_id", coalesce(col("text").cast("string"), lit("")).alias("text")
    )
    examples = texts.join(sampled_labels, "doc_id").groupBy("doc_id", "label")
    with ScratchTable(examples.agg(F.min("text").alias("text"))) as examples:
        remaining_bytes, excluded_ids = max_bytes, []
        for _, doc_id, size in sorted(
            examples.select(*sort_keys, octet_length("text")).collect()
        ):
            if size <= remaining_bytes:
                remaining_bytes -= size
            else:
                excluded_ids.append(doc_id)
        excluded = docs.sparkSession.createDataFrame(
            pa.table({"doc_id": pa.array(excluded_ids, pa.int64())})
        )
        selected = examples.join(broadcast(excluded), "doc_id", "left_anti")
        table = selected.withColumn("draw", sort_keys[0]).toArrow()
    table = table.sort_by([("draw", "ascending"), ("doc_id", "ascending")])
    return Sample(table["text"].combine_chunks(), table["label"].to_numpy())


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
