"""Benchmark decontamination using a prefix-filtered set similarity join.

A window is a sequence of consecutive words in a benchmark item, represented as a set of word
shingles. A document span that differs from it in `k` words is missing at most `k * width` shingles,
so it must contain one of any `k * width + 1`. The first pass counts shingle frequencies in the
corpus, and each window's rarest shingles become its prefix. The second pass joins documents to the
prefixes only, prunes candidates by length and position, and verifies the rest word by word.

The benchmark is broadcast in blocks of bounded size, so documents are never shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_sort,
    array_union,
    coalesce,
    col,
    collect_list,
    concat_ws,
    flatten,
    get,
    octet_length,
    sha2,
    size,
    struct,
    unhex,
    zip_with,
)

from docketry.functions.evaluation import with_columns_evaluated_once
from docketry.llm.arrays import Lists, concat_ranges, batch_slices
from docketry.llm.frames import pack_rows, with_running_totals
from docketry.llm.tasks import map_texts, iter_chunks, share
from docketry.llm.words import ALPHANUMERIC, Words, rolling_hashes, split_words
from docketry.operators.lookups import Lookup
from docketry.operators.workspace import Workspace

# Size limit for benchmark text per broadcast. Each additional block costs two more corpus passes.
BLOCK_BYTES = 16 << 20

_OUTPUT_COLUMNS = ("n_words", "n_hit", "item_ids", "spans", "contaminated")
_MATCH_SCHEMA = "struct<n_words: long, hits: array<long>, item_ids: array<string>>"
_WINDOW_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class ContaminationRule:
    """A document is contaminated when matched windows cover at least `min_share` of its words.

    A window is any `window_words` consecutive words of an item, or the entire item if shorter.
    A match may differ in up to `changed_words` words, capped so that at least one shingle always
    stays intact. When that tolerance is 0, `shingle_words` affects only performance.
    """

    window_words: int = 13
    min_share: float = 0.05
    changed_words: int = 0
    shingle_words: int = 3


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Annotate each row with the overlap between its `text` and `benchmark` (`item_id`, `text`).

    Words are alphanumeric sequences, with A-Z lower-cased. The added columns replace any of the
    same name: `n_words`, `n_hit` (number of words covered by a matched window), `item_ids` (sorted
    strings), `spans` (ranges of matched words, with zero-based `start` and exclusive `end`) and
    `contaminated`.

    Matching uses only the text, so document ids may be null or duplicated. Null text has no words,
    and an empty benchmark matches nothing. Items with a null id still match but are omitted from
    `item_ids`, and duplicate item ids are listed once.
    """
    annotated_df = _with_contamination(
        docs.drop(*_OUTPUT_COLUMNS), benchmark, rule, block_bytes
    )
    return annotated_df.select("row.*", *_OUTPUT_COLUMNS)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop the rows that `find_contamination` flags, preserving the input columns."""
    return (
        _with_contamination(docs, benchmark, rule, BLOCK_BYTES)
        .where("NOT contaminated")
        .select("row.*")
    )


def _with_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule, block_bytes: int
) -> DataFrame:
    first_block, *remaining_blocks = _split_benchmark(benchmark, block_bytes)
    df = with_columns_evaluated_once(
        pack_rows(docs, "text"), match=_match_block(docs, first_block, rule)
    )
    df = df.select("row", "text", "match.*")
    if remaining_blocks:
        df = _merge_block_hits(df, docs, remaining_blocks, rule)
    threshold = Fraction(str(rule.min_share))
    n_hit = size("hits").cast("long")
    meets_threshold = (
        n_hit * threshold.denominator >= col("n_words") * threshold.numerator
    )
    return df.withColumns(
        {
            "n_hit": n_hit,
            "item_ids": array_sort(array_distinct(array_compact("item_ids"))),
            "spans": _hits_to_spans(col("hits")),
            "contaminated": (n_hit > 0) & meets_threshold,
        }
    )


def _split_benchmark(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Split the benchmark into blocks that exceed `block_bytes` by less than one item."""
    items = benchmark.selectExpr("string(item_id) AS item_id", "string(text) AS text")
    items = items.where("text != ''")
    item_bytes = octet_length(concat_ws(" ", "item_id", "text"))
    total_bytes = items.agg(F.sum(item_bytes)).first()[0] or 0
    if total_bytes <= block_bytes:
        return [items]
    items_with_offsets = with_running_totals(
        items, ["item_id", "text"], start=item_bytes
    )
    starts = range(0, total_bytes, block_bytes)
    return [
        items_with_offsets.where(col("start").between(start, start + block_bytes - 1))
        for start in starts
    ]


def _merge_block_hits(
    df: DataFrame, docs: DataFrame, blocks: list[DataFrame], rule: ContaminationRule
) -> DataFrame:
    """Merge hits from additional blocks, run sequentially so a task holds only one in memory."""
    digest = unhex(sha2(col("text").cast("string"), 256)).alias("digest")
    with Workspace() as workspace:
        block_hits = []
        for block in blocks:
            matches = with_columns_evaluated_once(
                docs.select("text"), match=_match_block(docs, block, rule)
            )
            block_hits.append(
                workspace.table(
                    matches.where("size(match.hits) > 0").select(digest, "match")
                )
            )
        by_digest = reduce(DataFrame.union, block_hits).distinct().groupBy("digest")
        hits_lookup = Lookup(
            by_digest.agg(collect_list("match").alias("further")), "digest"
        )

    def merge_arrays(name: str) -> Column:
        return coalesce(array_sort(array_union(name, flatten(f"further.{name}"))), name)

    df = hits_lookup.extend(df.select("*", digest))
    return df.withColumns({name: merge_arrays(name) for name in ("hits", "item_ids")})


def _hits_to_spans(hits: Column) -> Column:
    """Collapse consecutive positions in a sorted array into half-open spans."""
    starts = F.filter(hits, lambda hit, i: ~get(hits, i - 1).eqNullSafe(hit - 1))
    inclusive_ends = F.filter(
        hits, lambda hit, i: ~get(hits, i + 1).eqNullSafe(hit + 1)
    )
    return zip_with(
        starts,
        inclusive_ends,
        lambda start, last: struct(start.alias("start"), (last + 1).alias("end")),
    )


def _match_block(docs: DataFrame, block: DataFrame, rule: ContaminationRule) -> Column:
    """Build a column expression that matches `text` against one benchmark block."""
    items = block.toArrow()
    windows = _Windows(
        items["item_id"].combine_chunks(), items["text"].combine_chunks(), rule
    )
    index = share(
        docs.sparkSession,
        _PrefixIndex(windows, _count_corpus_shingles(docs, windows.shingles)),
    )
    return map_texts("text", lambda texts: index.value.match(texts), _MATCH_SCHEMA)


def _count_corpus_shingles(docs: DataFrame, shingles: "_Shingles") -> np.ndarray:
    """Count the occurrences of each benchmark shingle across all documents."""
    broadcast = share(docs.sparkSession, shingles)
    counts = np.zeros(len(shingles.hashes), np.int64)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_counts = np.zeros(len(broadcast.value.hashes), np.int64)
        for batch in batches:
            for texts in iter_chunks(batch["text"]):
                np.add.at(
                    local_counts,
                    broadcast.value.find(split_words(texts, ALPHANUMERIC).hashes())[1],
                    1,
                )
        yield pa.record_batch(
            {
                "shingle": np.flatnonzero(local_counts),
                "count": local_counts[local_counts > 0],
            }
        )

    partial_counts = docs.selectExpr("string(text) AS text").mapInArrow(
        count_partition, "shingle long, count long"
    )
    totals = (
        partial_counts.groupBy("shingle").agg(F.sum("count").alias("count")).toArrow()
    )
    broadcast.destroy()
    counts[totals["shingle"].to_numpy()] = totals["count"].to_numpy()
    return counts


class _Shingles:
    """A searchable set of shingle hashes, with ids assigned in ascending hash order."""

    def __init__(self, hashes: np.ndarray, widths: list[int]):
        self.hashes = np.unique(hashes)
        self.widths = widths
        # A prefilter on the low hash bits rejects most shingles without a binary search.
        self._mask = (16 << len(self.hashes).bit_length()) - 1
        self._may_hold = np.zeros(self._mask + 1, bool)
        self._may_hold[self.hashes & self._mask] = True

    def find(self, word_hashes: Lists) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions in `word_hashes.values` and the ids of matching shingles."""
        matches = [np.zeros((2, 0), np.int64)]
        for width in self.widths:
            hashes = rolling_hashes(word_hashes.values, width)
            candidates = np.flatnonzero(
                self._may_hold[hashes.view(np.int64) & self._mask]
            )
            shingle_ids = np.searchsorted(self.hashes, hashes[candidates]) % len(
                self.hashes
            )
            matches.append(
                np.stack([candidates, shingle_ids])[
                    :, self.hashes[shingle_ids] == hashes[candidates]
                ]
            )
        positions, shingle_ids = np.concatenate(matches, axis=1)
        return positions, shingle_ids


class _Windows:
    """Sliding windows over benchmark items, stored as starts and lengths in a flat word array."""

    def __init__(self, item_ids: pa.Array, texts: pa.Array, rule: ContaminationRule):
        words = split_words(texts, ALPHANUMERIC)
        hashes = words.hashes()
        window_counts = np.maximum(
            hashes.sizes - rule.window_words + 1, hashes.sizes > 0
        )
        lengths = np.minimum(hashes.sizes, rule.window_words)
        widths = np.minimum(lengths, rule.shingle_words)

        self.item_ids = item_ids
        self.words = words.spelled()
        self.items = np.repeat(np.arange(len(texts)), window_counts)
        self.starts, self.lengths = (
            concat_ranges(words.offsets[:-1], window_counts),
            lengths[self.items],
        )
        self.widths = widths[self.items]
        self.tolerances = np.minimum(
            rule.changed_words, self.lengths // self.widths - 1
        )

        shingle_hashes = np.zeros_like(hashes.values)
        unique_widths = np.unique(self.widths).tolist()
        for width in unique_widths:
            item_indices = np.flatnonzero(widths == width)
            positions = concat_ranges(
                words.offsets[item_indices], hashes.sizes[item_indices] - width + 1
            )
            shingle_hashes[positions] = rolling_hashes(hashes.values, width)[positions]
        self.shingles = _Shingles(shingle_hashes, unique_widths)
        self._shingle_at = np.searchsorted(self.shingles.hashes, shingle_hashes)

    def prefixes(self, shingle_counts: np.ndarray) -> np.ndarray:
        """Select each window's prefix of rarest shingles as (shingle id, window id, offset)."""
        prefix_batches = [np.zeros((3, 0), np.int64)]
        for batch_start in range(0, len(self.starts), _WINDOW_BATCH_SIZE):
            batch = np.arange(
                batch_start, min(batch_start + _WINDOW_BATCH_SIZE, len(self.starts))
            )
            sizes = self.lengths[batch] - self.widths[batch] + 1
            window_ids = np.repeat(batch, sizes)
            offsets = concat_ranges(np.zeros_like(sizes), sizes)
            shingle_ids = self._shingle_at[self.starts[window_ids] + offsets]
            frequency_order = np.lexsort(
                (shingle_ids, shingle_counts[shingle_ids], window_ids)
            )
            prefix_indices = frequency_order[
                offsets <= self.tolerances[window_ids] * self.widths[window_ids]
            ]
            prefix_batches.append(
                np.stack([shingle_ids, window_ids, offsets])[:, prefix_indices]
            )
        return np.concatenate(prefix_batches, axis=1)


class _PrefixIndex:
    """An inverted index from each prefix shingle to its windows and its offsets within them."""

    def __init__(self, windows: _Windows, shingle_counts: np.ndarray):
        shingle_ids, self._windows_of, self._places = windows.prefixes(shingle_counts)
        hashes = windows.shingles.hashes[shingle_ids]
        self._windows = windows
        self._shingles = _Shingles(hashes, windows.shingles.widths)
        order = np.argsort(hashes)
        posting_starts = np.searchsorted(hashes[order], self._shingles.hashes)
        self._entries = Lists(order, np.append(posting_starts, len(order)))

    def match(self, texts: pa.Array) -> pa.Array:
        """Return the word count, matched word positions and matching item ids for each text."""
        words = split_words(texts, ALPHANUMERIC)
        n_items = max(len(self._windows.item_ids), 1)
        is_hit = np.zeros(len(words.starts), bool)
        pair_keys = np.zeros(0, np.int64)
        for text_indices, starts, window_ids in self._candidates(words):
            is_match = self._verify(words, starts, window_ids)
            is_hit[
                concat_ranges(
                    starts[is_match], self._windows.lengths[window_ids[is_match]]
                )
            ] = True
            pair_keys = np.union1d(
                pair_keys,
                (text_indices * n_items + self._windows.items[window_ids])[is_match],
            )

        hits = Lists(np.arange(len(is_hit)), words.offsets).where(is_hit)
        positions = hits.values - words.offsets[hits.owners]
        item_offsets = np.searchsorted(pair_keys // n_items, np.arange(len(texts) + 1))
        item_ids = self._windows.item_ids.take(pair_keys % n_items)
        fields = {
            "n_words": pa.array(np.diff(words.offsets)),
            "hits": pa.ListArray.from_arrays(hits.offsets.astype(np.int32), positions),
            "item_ids": pa.ListArray.from_arrays(
                item_offsets.astype(np.int32), item_ids
            ),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    def _candidates(
        self, words: Words
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (text indices, starts, window ids) for prefix hits whose window fits the text."""
        positions, shingle_ids = self._shingles.find(words.hashes())
        fan_out = (
            self._entries.offsets[shingle_ids + 1] - self._entries.offsets[shingle_ids]
        )
        for batch in batch_slices(fan_out, _WINDOW_BATCH_SIZE):
            postings = self._entries.take(shingle_ids[batch]).values
            hit_positions = np.repeat(positions[batch], fan_out[batch])
            window_ids = self._windows_of[postings]
            text_indices = np.searchsorted(words.offsets, hit_positions, "right") - 1
            starts = hit_positions - self._places[postings]
            start_in_bounds = starts >= words.offsets[text_indices]
            end_in_bounds = (
                starts + self._windows.lengths[window_ids]
                <= words.offsets[text_indices + 1]
            )
            in_bounds = start_in_bounds & end_in_bounds
            yield text_indices[in_bounds], starts[in_bounds], window_ids[in_bounds]

    def _verify(
        self, words: Words, starts: np.ndarray, window_ids: np.ndarray
    ) -> np.ndarray:
        """Return whether each window matches at its start, comparing word bytes, not hashes."""
        lengths = self._windows.lengths[window_ids]
        actual = words.spelled(concat_ranges(starts, lengths))
        expected = self._windows.words.take(
            concat_ranges(self._windows.starts[window_ids], lengths)
        )
        is_mismatch = pc.not_equal(actual, expected).to_numpy(zero_copy_only=False)
        mismatch_counts = np.bincount(
            np.repeat(np.arange(len(starts)), lengths), is_mismatch, len(starts)
        )
        return mismatch_counts <= self._windows.tolerances[window_ids]
