"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

The update rule follows McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from docketry.llm.arrays import Lists, mix64
from docketry.llm.tasks import map_texts, iter_chunks, share
from docketry.llm.training import Sample, sigmoid
from docketry.llm.words import (
    WORDS_AND_SYMBOLS,
    Words,
    build_alphabet,
    rolling_hashes,
    split_words,
)

QUALITY_THRESHOLD = 0.3

# Shared feature buckets: one for all repeated-word bigrams and one for all end-of-text bigrams.
_STUTTER, _TEXT_END = 0, 1
# Character class of each byte: symbol, lowercase letter, uppercase letter or digit.
_CHAR_CLASSES = np.frombuffer(
    build_alphabet(rb"[a-z\x80-\xFF]", rb"[A-Z]", rb"[0-9]"), np.uint8
)
_SHAPE_HASHES = mix64(np.arange(1, 65, dtype=np.uint64))


@dataclass(frozen=True)
class QualityModel:
    """Holds a bias and one weight per hash bucket, so its size is independent of the corpus."""

    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return each text's probability of being high quality, via a sparse n-gram dot product."""
        buckets, values = _extract_features(texts, len(self.weights))
        return sigmoid(self.bias + buckets.sums(self.weights[buckets.values] * values))


def fit_quality(
    sample: Sample,
    *,
    hash_bits: int = 20,
    epochs: int = 3,
    learning_rate: float = 20.0,
    smoothing: float = 1.0,
    l1: float = 1e-3,
    l2: float = 1e-4,
) -> QualityModel:
    """Train online, one example at a time, on a `labelled_sample` where 1 means high quality.

    The per-coordinate learning rate is `learning_rate / (smoothing + sqrt(n))`, where `n` is the
    sum of squared gradients. `l1` keeps the weights of n-grams with little evidence at zero. An
    empty sample yields a model that scores every text 0.5.
    """
    bias_idx = 1 << hash_bits
    examples = []
    for chunk in iter_chunks(sample.texts):
        buckets, values = _extract_features(chunk, bias_idx)
        for idx, vals in zip(buckets.each(), Lists(values, buckets.offsets).each()):
            examples.append(
                (np.append(idx, np.int32(bias_idx)), np.append(vals, np.float32(1)))
            )

    z = np.zeros(bias_idx + 1)
    sqrt_n = np.zeros(bias_idx + 1)

    def compute_weights(z_i: np.ndarray, sqrt_n_i: np.ndarray) -> np.ndarray:
        """Return the weights that minimize the regularized loss over all examples seen so far."""
        return (np.clip(z_i, -l1, l1) - z_i) / (
            (smoothing + sqrt_n_i) / learning_rate + l2
        )

    for _ in range(epochs):
        for (idx, values), label in zip(examples, sample.labels):
            z_i, sqrt_n_i = z.take(idx), sqrt_n.take(idx)
            weights = compute_weights(z_i, sqrt_n_i)
            gradient = (sigmoid((weights * values).sum()) - label) * values
            sqrt_n[idx] = new_sqrt_n_i = np.sqrt(sqrt_n_i**2 + gradient**2)
            z[idx] = (
                z_i + gradient - (new_sqrt_n_i - sqrt_n_i) / learning_rate * weights
            )
    weights = compute_weights(z, sqrt_n)
    return QualityModel(weights[:-1].astype(np.float32), float(weights[-1]))


def score_quality(
    docs: DataFrame, model: QualityModel, name: str = "score"
) -> DataFrame:
    """Add the column `name` with the probability (0 to 1) that the whole `text` is high quality.

    Rows are scored on their text alone, without a shuffle, so ids may be null or duplicated. Null
    and empty texts are scored using only the bias. An existing column called `name` is replaced.
    """
    return docs.withColumn(name, _score(docs, model))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Keep the rows that score at least `threshold`, leaving their columns unchanged."""
    return docs.where(_score(docs, model) >= threshold)


def _score(docs: DataFrame, model: QualityModel):
    shared_model = share(docs.sparkSession, model)
    return map_texts(
        "text", lambda texts: pa.array(shared_model.value.scores(texts)), "double"
    )


def _extract_features(texts: pa.Array, num_buckets: int) -> tuple[Lists, np.ndarray]:
    """Return each text as a sparse unit vector (buckets, values) of hashed unigrams and bigrams.

    Case is preserved and runs of symbols count as words, because both help identify low-quality
    text. Each word also adds a word shape feature, so out-of-vocabulary words still contribute.
    """
    tokens = split_words(texts, WORDS_AND_SYMBOLS, lower=False)
    unigrams = tokens.hashes()
    bigrams = rolling_hashes(unigrams.values, 2)
    bigrams[:-1][unigrams.values[1:] == unigrams.values[:-1]] = _STUTTER
    bigrams[unigrams.offsets[1:][unigrams.sizes > 0] - 1] = _TEXT_END
    hash_arrays = (unigrams.values, bigrams, _hash_word_shapes(tokens))
    features = np.column_stack(
        [(h & (num_buckets - 1)).astype(np.int32) for h in hash_arrays]
    )
    features = Lists(features.ravel(), len(hash_arrays) * unigrams.offsets)
    buckets, counts = features.tallied()
    return buckets, np.sqrt(
        counts / np.repeat(features.sizes, buckets.sizes), dtype=np.float32
    )


def _hash_word_shapes(words: Words) -> np.ndarray:
    """Hash each word's first and last character class and its length, capped at three."""
    data = np.frombuffer(words.data, np.uint8)
    first = _CHAR_CLASSES[data[words.starts]]
    last = _CHAR_CLASSES[data[words.ends - 1]]
    return _SHAPE_HASHES[
        16 * first + 4 * last + np.minimum(words.ends - words.starts, 3)
    ]
