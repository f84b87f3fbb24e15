"""Write a corpus as raw token ids with a minimal perfect hash index, and read it back by key.

See `docketry.llm.token_files` for the file format. Executors read and write the files; the driver
only handles the manifest, which holds one token count per shard.
"""

import json
import math
from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    conv,
    expr,
    get,
    max_by,
    md5,
    min_by,
    spark_partition_id,
    substring,
    unhex,
    when,
    xxhash64,
)

from docketry.llm.arrays import counts_to_offsets, batch_slices
from docketry.llm.encoding import Encoder
from docketry.llm.frames import long_array
from docketry.llm.tasks import chunk_slices, share
from docketry.llm.token_files import MANIFEST_FILE, SLOT_DTYPE, Manifest, TokenFiles
from docketry.llm.words import concat_utf8
from docketry.storage.files import Folder
from docketry.storage.scratch import ScratchTable

# Approximate maximum number of keys per index partition. One task builds each perfect hash.
KEYS_PER_PART = 1 << 20

_RECORD_SCHEMA = "doc_id long, copy long, shard int, offset long, n_tokens long"
_TOKENS_PER_READ = 1 << 20

Batches = Iterator[pa.RecordBatch]


class TokenStore:
    """A fully written store, keyed by `doc_id` and `copy`, which numbers rows with the same id."""

    def __init__(self, folder: Folder):
        self.folder = folder
        self.manifest = Manifest(**json.loads(folder.read_file(MANIFEST_FILE)))

    def keys(self) -> DataFrame:
        """Return the (`doc_id`, `copy`) key of every document."""
        return (
            (self.folder / "records")
            .read_parquet(_RECORD_SCHEMA)
            .select("doc_id", "copy")
        )

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Look up (`doc_id`, `copy`) keys in the index and read their token ids from the shards.

        Returns the key, `shard`, `start` (the global token offset), `n_tokens`, and `ids` as
        little-endian unsigned 32-bit integers. Keys missing from the store are dropped.
        """
        location = self.folder.uri()
        manifest = self.manifest
        keys = keys.selectExpr("bigint(doc_id) AS doc_id", "bigint(copy) AS copy")
        keys = _with_digest(keys, manifest.index_parts).repartition("part")
        located = keys.sortWithinPartitions("part").mapInArrow(
            partial(_locate_documents, location), _RECORD_SCHEMA
        )
        located = located.repartition("shard", expr(f"offset DIV {_TOKENS_PER_READ}"))
        fetched = located.sortWithinPartitions("shard", "offset").mapInArrow(
            partial(_read_token_ids, location, manifest.dtype),
            f"{_RECORD_SCHEMA}, ids binary",
        )
        shard_starts = long_array(accumulate(manifest.shard_tokens, initial=0))
        start = (get(shard_starts, "shard") + col("offset")).alias("start")
        return fetched.select("doc_id", "copy", "shard", start, "n_tokens", "ids")


def write_token_store(
    docs: DataFrame, folder: Folder, encoder: Encoder, shards: int | None = None
) -> TokenStore:
    """Tokenize each row's full `text` and write it to a new `folder`, in ascending `doc_id` order.

    Shards are range-partitioned by id; by default their number is Spark's shuffle partition count.
    Null text is treated as empty. Rows with duplicate ids are all written, as copies 0, 1, ...
    ordered by text hash, and may span multiple shards. Null ids sort first. Empty input produces
    an empty store. Other columns are ignored.
    """
    if folder.exists():
        raise FileExistsError(f"A token store needs a new folder: {folder}")
    folder.make()
    spark, location = docs.sparkSession, folder.uri()
    write_shard = partial(_write_shard, location, share(spark, encoder))
    encoded = _partition_into_shards(docs, shards).mapInArrow(
        write_shard, f"{_RECORD_SCHEMA}, place long"
    )
    with ScratchTable(encoded) as shard_records:
        totals = _shard_totals(shard_records)
        _with_global_copy_numbers(shard_records, totals).write.parquet(
            (folder / "records").path
        )
    records = (folder / "records").read_parquet(_RECORD_SCHEMA)

    token_counts = {total.shard: total.n_tokens for total in totals}
    shard_tokens = [
        token_counts.get(shard, 0) for shard in range(max(token_counts, default=0) + 1)
    ]
    n_parts = max(
        len(shard_tokens),
        math.ceil(sum(total.n_docs for total in totals) / KEYS_PER_PART),
    )
    partitioned = _with_digest(records, n_parts).repartitionById(n_parts, "part")
    partitioned.mapInArrow(partial(_write_index, location), "part int").collect()

    manifest = Manifest(
        encoder.name, encoder.end_id, encoder.dtype, shard_tokens, n_parts
    )
    folder.create_file(MANIFEST_FILE, json.dumps(manifest._asdict()))
    return TokenStore(folder)


def _partition_into_shards(docs: DataFrame, shards: int | None) -> DataFrame:
    """Range-partition and sort rows, using the source partition id to spread exact duplicates."""
    docs = docs.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")
    docs = docs.withColumns(
        {"text_hash": xxhash64("text"), "origin": spark_partition_id()}
    )
    partitioned = docs.repartitionByRange(
        *([shards] if shards else []), "doc_id", "text_hash", "origin"
    )
    return partitioned.sortWithinPartitions("doc_id", "text_hash").select(
        "doc_id", "text"
    )


def _shard_totals(records: DataFrame) -> list[Row]:
    """Collect the counts and boundary keys of each non-empty shard, in shard order."""
    totals = records.groupBy("shard").agg(
        F.sum("n_tokens").alias("n_tokens"),
        F.count("*").alias("n_docs"),
        min_by("doc_id", "place").alias("first_id"),
        max_by("doc_id", "place").alias("last_id"),
        max_by("copy", "place").alias("last_copy"),
    )
    return sorted(totals.collect())


def _with_global_copy_numbers(records: DataFrame, totals: list[Row]) -> DataFrame:
    """Offset `copy` for ids that continue from earlier shards, since each task counts from 0."""
    prior_copies, last_id, n_copies = {}, None, 0
    for total in totals:
        prior_copies[total.shard] = n_copies if total.first_id == last_id else 0
        carryover = prior_copies[total.shard] if total.first_id == total.last_id else 0
        last_id = total.last_id
        n_copies = carryover + total.last_copy + 1
    copy_offsets = long_array(
        prior_copies.get(shard, 0) for shard in range(max(prior_copies, default=0) + 1)
    )
    has_first_id = col("copy") == col("place")
    copy_offset = when(has_first_id, get(copy_offsets, "shard")).otherwise(0)
    return records.withColumn("copy", col("copy") + copy_offset).drop("place")


def _with_digest(keys: DataFrame, n_parts: int) -> DataFrame:
    """Add each key's `digest` and index partition (`part`), computed as in `TokenReader`."""
    digest = md5(concat_ws("/", "doc_id", "copy"))
    part = conv(substring(digest, 1, 8), 16, 10).cast("long") % n_parts
    return keys.withColumns({"digest": unhex(digest), "part": part.cast("int")})


def _digests_to_keys(digests: pa.Array) -> np.ndarray:
    return np.frombuffer(concat_utf8(digests)[0], "<u8").reshape(-1, 2)


def _write_shard(location: str, encoder: Broadcast, batches: Batches) -> Batches:
    shard = TaskContext.get().partitionId()
    tokens_written = 0
    docs_written = 0
    last_id, copy = None, -1
    with TokenFiles(location).writing_shard(shard) as stream:
        for batch in batches:
            for chunk in chunk_slices(batch["text"]):
                docs, copies = batch[chunk], []
                for doc_id in docs["doc_id"].to_pylist():
                    last_id, copy = doc_id, copy + 1 if doc_id == last_id else 0
                    copies.append(copy)
                token_ids = encoder.value.encode(docs["text"])
                stream.write(token_ids.values.tobytes())
                yield pa.record_batch(
                    {
                        "doc_id": docs["doc_id"],
                        "copy": copies,
                        "shard": np.full(len(docs), shard, np.int32),
                        "offset": tokens_written + token_ids.offsets[:-1],
                        "n_tokens": token_ids.sizes,
                        "place": docs_written + np.arange(len(docs)),
                    }
                )
                tokens_written += len(token_ids.values)
                docs_written += len(docs)


def _write_index(location: str, batches: Batches) -> Batches:
    part = TaskContext.get().partitionId()
    keys = [np.zeros((0, 2), "<u8")]
    slots = []
    for batch in batches:
        keys.append(_digests_to_keys(batch["digest"]))
        slots.append(np.zeros(len(batch), SLOT_DTYPE))
        for name in ("shard", "offset", "n_tokens"):
            slots[-1][name] = batch[name].to_numpy()
    slots = np.concatenate([np.zeros(0, SLOT_DTYPE), *slots])
    TokenFiles(location).write_index(part, np.concatenate(keys), slots)
    yield pa.record_batch({"part": pa.array([part], pa.int32())})


def _locate_documents(location: str, batches: Batches) -> Batches:
    files = TokenFiles(location)
    for part, keys in _split_batches_by("part", batches):
        found, slots = files.locate(part, _digests_to_keys(keys["digest"]))
        yield pa.record_batch(
            {
                "doc_id": keys["doc_id"].take(found),
                "copy": keys["copy"].take(found),
                "shard": slots["shard"].astype(np.int32),
                "offset": slots["offset"].astype(np.int64),
                "n_tokens": slots["n_tokens"].astype(np.int64),
            }
        )


def _read_token_ids(location: str, dtype: str, batches: Batches) -> Batches:
    """Read each document's token ids, coalescing reads of nearby documents in a shard."""
    files = TokenFiles(location)
    for shard, records in _split_batches_by("shard", batches):
        starts, sizes = records["offset"].to_numpy(), records["n_tokens"].to_numpy()
        sizes_with_gaps = np.maximum(np.diff(starts + sizes, prepend=starts[0]), sizes)
        for chunk in batch_slices(sizes_with_gaps, _TOKENS_PER_READ):
            start, end = starts[chunk][0], starts[chunk][-1] + sizes[chunk][-1]
            block = files.read_ids(shard, start, end - start, dtype)
            doc_tokens = [
                block[pos : pos + n]
                for pos, n in zip(starts[chunk] - start, sizes[chunk])
            ]
            byte_offsets = (4 * counts_to_offsets(sizes[chunk])).astype(np.int32)
            tokens_uint32 = np.concatenate(doc_tokens, dtype="<u4")
            buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(tokens_uint32)]
            token_ids = pa.Array.from_buffers(pa.binary(), len(doc_tokens), buffers)
            yield records[chunk].append_column("ids", token_ids)


def _split_batches_by(
    column: str, batches: Batches
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield (value, rows) for each value of `column` in each batch, which must be sorted by it."""
    for batch in batches:
        groups = np.unique(
            batch[column].to_numpy(), return_index=True, return_counts=True
        )
        for value, start, count in zip(*groups):
            yield int(value), batch.slice(start, count)
