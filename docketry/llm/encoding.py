"""Encode texts as token ids using a vocabulary file from the `tokenizers` library."""

from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from docketry.llm.arrays import Lists, counts_to_offsets
from docketry.llm.tasks import iter_chunks
from docketry.llm.words import NON_SPACE, WordCache, concat_utf8, split_words

# Sentinel inserted between words so that many can be encoded in one tokenizer call.
_SEPARATOR = "\0"
_PROBE_TEXT = "It's  a\tprobe,\r\n of white space ."
# Keep batches small: the tokenizer uses on the order of 100 times its input size in memory.
_ENCODE_BATCH_BYTES = 1 << 17


class Encoder:
    """Encodes whole texts without adding special tokens, and appends `end_id` to each.

    Use `by_word` with tokenizers that split on whitespace and discard it. These produce the same
    ids word by word, so each distinct word is encoded once and cached, which is much faster.
    The file is loaded on construction and serialized with the encoder, so executors don't need it.
    """

    def __init__(
        self, tokenizer_file: str | Path, end_id: int, *, by_word: bool = False
    ):
        self._tokenizer = Tokenizer.from_file(str(tokenizer_file))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.name = Path(tokenizer_file).name
        self.end_id = end_id
        max_id = max(end_id, *self._tokenizer.get_vocab().values())
        self.dtype = "<u2" if max_id < 1 << 16 else "<u4"
        self._cache = WordCache(self._encode_words) if by_word else None
        whole = self._encode_each([_PROBE_TEXT])
        per_word = self._encode_each(_PROBE_TEXT.split())
        if by_word and not np.array_equal(whole.values, per_word.values):
            raise ValueError(
                f"{self.name} encodes white space, so it cannot go word by word."
            )

    def encode(self, texts: pa.Array) -> Lists:
        """Return the token ids of each text. Null is treated as empty and yields only `end_id`."""
        if self._cache:
            ids = self._cache.results(split_words(texts, NON_SPACE, lower=False))
        else:
            chunks = iter_chunks(
                texts.cast(pa.large_binary()).fill_null(b""), _ENCODE_BATCH_BYTES
            )
            ids = Lists.joined(
                [self._encode_each(_decode_texts(chunk)) for chunk in chunks]
            )
        terminated_ids = np.insert(ids.values, ids.offsets[1:], self.end_id)
        return Lists(terminated_ids, counts_to_offsets(ids.sizes + 1))

    def _encode_each(self, texts: list[str]) -> Lists:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = [encoding.ids for encoding in encodings]
        values = np.fromiter(chain.from_iterable(ids), self.dtype)
        return Lists(values, counts_to_offsets([len(text_ids) for text_ids in ids]))

    def _encode_words(self, words: pa.Array) -> Lists:
        separator_ids = self._encode_each([_SEPARATOR]).values
        parts = [self._encode_each([])]
        suffix, empty = pa.array([f" {_SEPARATOR} ", ""], pa.large_binary())
        for chunk in iter_chunks(words, _ENCODE_BATCH_BYTES):
            delimited, _ = concat_utf8(
                pc.binary_join_element_wise(chunk, suffix, empty)
            )
            ids = self._encode_each([delimited.decode(errors="replace")]).values
            ends = (
                np.flatnonzero(ids == separator_ids[0])
                if len(separator_ids) == 1
                else []
            )
            if len(ends) == len(chunk):
                parts.append(
                    Lists(
                        np.delete(ids, ends), np.append(0, ends - np.arange(len(ends)))
                    )
                )
            else:
                parts.append(self._encode_each(_decode_texts(chunk)))
        return Lists.joined(parts)


def _decode_texts(texts: pa.Array) -> list[str]:
    return [text.decode(errors="replace") for text in texts.to_pylist()]
