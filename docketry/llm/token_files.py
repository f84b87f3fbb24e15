"""The token store file format, written by Spark tasks and read by a trainer without Spark.

    manifest.json        the fields of `Manifest`; written last to mark the store as complete
    shard-000000.bin     raw little-endian token ids; shards in name order form the full stream
    index-000000.hash    a minimal perfect hash over the keys of one index partition
    index-000000.slots   a `SLOT_DTYPE` record per key in that partition: fingerprint and location

A document lookup takes one read for its slot and one for its token ids, regardless of store size.
"""

import hashlib
import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem

from docketry.llm.perfect_hash import PerfectHash

MANIFEST_FILE = "manifest.json"
SLOT_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("offset", "<i8"), ("n_tokens", "<u4"), ("shard", "<i4")]
)


class Manifest(NamedTuple):
    """Metadata required to read a token store."""

    tokenizer: str
    end_id: int
    dtype: str
    shard_tokens: list[int]
    index_parts: int


class TokenFiles:
    """File access for a store at an absolute path or URI on any Arrow-supported file system."""

    def __init__(self, location: str):
        self._system, self._root = FileSystem.from_uri(location)
        self._hashes: dict[int, PerfectHash] = {}

    def manifest(self) -> Manifest:
        return Manifest(**json.loads(self._read(MANIFEST_FILE)))

    def writing_shard(self, shard: int):
        """Return a context manager that yields the output stream for a shard's token ids."""
        return self._writing(f"shard-{shard:06}.bin")

    def read_ids(self, shard: int, offset: int, count: int, dtype: str) -> np.ndarray:
        return self._read_items(f"shard-{shard:06}.bin", offset, count, np.dtype(dtype))

    def write_index(self, partition: int, keys: np.ndarray, slots: np.ndarray) -> None:
        """Write an index partition mapping 128-bit `keys` to their token locations in `slots`."""
        perfect_hash = PerfectHash.build(keys)
        table = np.zeros(len(keys), SLOT_DTYPE)
        slot_indices = perfect_hash.slots(keys)
        table[slot_indices] = slots
        table["fingerprint"][slot_indices] = keys[:, 1]
        for extension, content in (
            ("hash", perfect_hash.to_bytes()),
            ("slots", table.tobytes()),
        ):
            with self._writing(f"index-{partition:06}.{extension}") as stream:
                stream.write(content)

    def locate(self, partition: int, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the `keys` found in the store, along with their slots."""
        if partition not in self._hashes:
            self._hashes[partition] = PerfectHash.from_bytes(
                self._read(f"index-{partition:06}.hash")
            )
        slot_indices = self._hashes[partition].slots(keys)
        candidates = np.flatnonzero(slot_indices >= 0)
        if not len(candidates):
            return candidates, np.zeros(0, SLOT_DTYPE)
        first = slot_indices[candidates].min()
        last = slot_indices[candidates].max()
        table = self._read_items(
            f"index-{partition:06}.slots", first, last - first + 1, SLOT_DTYPE
        )
        slots = table[slot_indices[candidates] - first]
        is_match = slots["fingerprint"] == keys[candidates, 1]
        return candidates[is_match], slots[is_match]

    @contextmanager
    def _writing(self, name: str) -> Iterator[pa.NativeFile]:
        """Write a file atomically, so that failed or retried tasks never expose partial output."""
        temp_path = f"{self._root}/_{name}.{uuid.uuid4().hex}"
        with self._system.open_output_stream(temp_path, compression=None) as stream:
            yield stream
        self._system.move(temp_path, f"{self._root}/{name}")

    def _read(self, name: str) -> bytes:
        with self._system.open_input_file(f"{self._root}/{name}") as file:
            return file.read()

    def _read_items(
        self, name: str, offset: int, count: int, dtype: np.dtype
    ) -> np.ndarray:
        with self._system.open_input_file(f"{self._root}/{name}") as file:
            data = file.read_at(
                int(count) * dtype.itemsize, int(offset) * dtype.itemsize
            )
        return np.frombuffer(data, dtype, int(count))


class TokenReader:
    """Random access to the documents in a token store by key."""

    def __init__(self, location: str):
        self._files = TokenFiles(location)
        self.manifest = self._files.manifest()

    def get(self, doc_id: int | None, copy_index: int = 0) -> np.ndarray | None:
        """Return a document's token ids, including the end token, or None if it is not found."""
        key = f"{copy_index}" if doc_id is None else f"{doc_id}/{copy_index}"
        digest = hashlib.md5(key.encode(), usedforsecurity=False).digest()
        partition = int.from_bytes(digest[:4]) % self.manifest.index_parts
        _, slots = self._files.locate(
            partition, np.frombuffer(digest, "<u8").reshape(1, 2)
        )
        if not len(slots):
            return None
        _, offset, n_tokens, shard = slots[0]
        return self._files.read_ids(shard, offset, n_tokens, self.manifest.dtype)
