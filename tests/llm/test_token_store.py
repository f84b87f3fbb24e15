import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from docketry.llm import queries
from docketry.llm.encoding import Encoder
from docketry.llm.perfect_hash import PerfectHash
from docketry.llm.token_files import TokenFiles, TokenReader
from docketry.llm.token_store import write_token_store
from tests.llm.corpus import EDGE_CASE_TEXTS, table, with_conflicting_columns
from tests.support import assert_same_rows

FRAGMENTS = [
    "It",
    "'s",
    "<|endoftext|>",
    "\u0301",
    "\0",
    "\x1c",
    "\x85",
    "\u00a0",
    "Σ",
    "12",
    "?!",
]


def tokenizer_file(name: str = queries.TOKENIZER_FILE) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def make_copy_rows(doc_id: int | None, texts: list[str]) -> list[tuple]:
    """Return (doc_id, copy, text) rows ordered by Spark's xxhash64 of the text."""
    sorted_texts = sorted(
        texts, key=lambda text: xxhash.xxh64_intdigest(text.encode(), 42) ^ 1 << 63
    )
    return [(doc_id, copy, text) for copy, text in enumerate(sorted_texts)]


@pytest.fixture(scope="module")
def encoder():
    return Encoder(tokenizer_file(), 2, by_word=True)


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = Tokenizer.from_file(tokenizer_file())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


@given(
    st.lists(
        st.lists(st.sampled_from([*FRAGMENTS, *" \t\n\v"]) | st.text()).map("".join)
    )
)
@settings(deadline=None)
def test_per_word_encoding_matches_full_text_encoding(encoder, plain_ids, texts):
    encoded = encoder.encode(pa.array(texts, pa.string()))
    assert [ids.tolist() for ids in encoded.each()] == list(map(plain_ids, texts))


def test_whitespace_encoding_tokenizer_requires_full_text_mode():
    tokenizer_path = tokenizer_file("byte_bpe_50k.json")
    text = "Two  words\n"
    with pytest.raises(ValueError):
        Encoder(tokenizer_path, 2, by_word=True)
    ids = Encoder(tokenizer_path, 70_000).encode(pa.array([text, None])).values.tolist()
    assert (
        ids[-2:] == [70_000, 70_000]
        and Tokenizer.from_file(tokenizer_path).decode(ids[:-2]) == text
    )


@pytest.mark.parametrize("count", [0, 1, 2, 50_000])
def test_perfect_hash_is_collision_free_minimal_and_compact(count):
    keys = np.column_stack([np.arange(count) // 3, np.arange(count) % 3]).astype(
        np.uint64
    )
    serialized = PerfectHash.build(keys).to_bytes()
    assert sorted(PerfectHash.from_bytes(serialized).slots(keys)) == list(range(count))
    assert 8 * len(serialized) <= 4 * count + 512


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError):
        PerfectHash.build(np.ones((2, 2), np.uint64))


def test_edge_case_rows_round_trip_by_key_and_as_stream(
    spark, folder, encoder, plain_ids
):
    sorted_rows = make_copy_rows(None, ["no id", "nor this"]) + make_copy_rows(
        -5, ["a", "a", "b"]
    )
    sorted_rows += [(2**40 * i, 0, text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    docs = table(spark, [(doc_id, text) for doc_id, _, text in reversed(sorted_rows)])
    store_dir = folder / "100% [tokens]"
    store = write_token_store(
        with_conflicting_columns(docs, "copy", "shard"), store_dir, encoder, shards=3
    )

    stream = []
    expected = []
    reader = TokenReader(store_dir.path)
    for doc_id, copy, text in sorted_rows:
        ids = plain_ids(text)
        assert reader.get(doc_id, copy).tolist() == ids
        expected.append(
            (doc_id, copy, len(stream), len(ids), np.array(ids, "<u4").tobytes())
        )
        stream += ids
    shards = sorted(Path(store_dir.path).glob("shard-*.bin"))
    assert len(shards) == 3
    assert (
        np.concatenate([np.fromfile(shard, "<u2") for shard in shards]).tolist()
        == stream
    )

    missing_keys = [(i, 0) for i in range(1, 300)] + [(-5, 3)]
    assert all(reader.get(*key) is None for key in missing_keys)
    keys = store.keys().union(
        table(spark, [*missing_keys, (-5, 0)], "doc_id long, copy long")
    )
    assert_same_rows(store.fetch(keys).drop("shard"), [*expected, expected[2]])


@pytest.mark.parametrize(
    ("hot_id", "kinds"), [(None, 1), (150, 3)], ids=["repeats", "versions"]
)
def test_hot_key_is_distributed_across_shards(
    spark, folder, encoder, plain_ids, hot_id, kinds
):
    hot_key_rows = make_copy_rows(hot_id, [f"version {i % kinds}" for i in range(400)])
    other_rows = [(doc_id, 0, f"text {doc_id}") for doc_id in range(1, 400, 2)]
    sorted_rows = sorted(
        hot_key_rows + other_rows, key=lambda row: (row[0] or 0, row[1])
    )
    docs = table(
        spark, [(doc_id, text) for doc_id, _, text in sorted_rows]
    ).repartition(16)
    store = write_token_store(docs, folder / "tokens", encoder, shards=6)

    offset, expected = 0, []
    for doc_id, copy, text in sorted_rows:
        ids = plain_ids(text)
        expected.append(
            (doc_id, copy, offset, len(ids), np.array(ids, "<u4").tobytes())
        )
        offset += len(ids)
    assert_same_rows(store.fetch(store.keys()).drop("shard"), expected)
    assert max(store.manifest.shard_tokens) < offset / 3


def test_writes_empty_store_and_rejects_overwrite(spark, folder, encoder):
    store = write_token_store(table(spark, []), folder / "tokens", encoder)
    assert store.fetch(store.keys()).count() == 0
    assert TokenReader(store.folder.path).get(1) is None
    with pytest.raises(FileExistsError):
        write_token_store(table(spark, []), store.folder, encoder)


def test_shard_write_is_atomic_and_idempotent(tmp_path):
    files = TokenFiles(str(tmp_path))
    with pytest.raises(InterruptedError), files.writing_shard(0) as stream:
        stream.write(b"\1\0")
        raise InterruptedError
    assert not list(tmp_path.glob("shard-*"))
    for _ in range(2):
        with files.writing_shard(0) as stream:
            stream.write(b"\1\0\2\0")
    assert files.read_ids(0, 0, 2, "<u2").tolist() == [1, 2]


def test_token_export_matches_tokenizer_output(spark, sample_dir, plain_ids):
    docs = queries.read_corpus_table(spark, sample_dir, "documents").select(
        "doc_id", "text"
    )
    offset, expected = 0, []
    for doc_id, text in sorted(docs.collect()):
        ids = np.array(plain_ids(text), "<u4")
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert_same_rows(queries.token_export(spark, sample_dir), expected)
