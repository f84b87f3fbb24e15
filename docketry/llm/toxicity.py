"""A toxicity classifier: bags of subwords, averaged embeddings and a linear softmax.

A word's embedding is the sum of the embeddings of its character n-grams and of the word itself, so
an unseen misspelling is embedded close to the intended word. A text's embedding is the mean over
its words. The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification".
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from docketry.llm.arrays import Lists, counts_to_offsets, concat_ranges
from docketry.llm.tasks import map_texts, iter_chunks, share
from docketry.llm.training import Sample, sigmoid
from docketry.llm.words import (
    ALPHANUMERIC,
    WordCache,
    hash_ranges,
    concat_utf8,
    split_words,
)

TOXICITY_THRESHOLD = 0.5
NGRAM_LENGTHS = (3, 4, 5, 6)


@dataclass(frozen=True)
class ToxicityModel:
    """Subword embeddings and the weights of a softmax over (clean, toxic).

    `rows` maps each hash bucket to a row of `embeddings`. Row 0 is a zero vector shared by all
    uninformative buckets.
    """

    rows: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray


class ToxicityScorer:
    """Scores batches of texts with a model, caching the margin of each distinct word."""

    def __init__(self, model: ToxicityModel):
        # The output layer is linear, so embeddings can be projected before they are averaged.
        self._margins = model.embeddings @ (model.output[:, 1] - model.output[:, 0])
        self._bias = model.bias[1] - model.bias[0]
        self._rows = model.rows
        self._cache = WordCache(self._word_margins)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        margins = self._cache.results(split_words(texts, ALPHANUMERIC))
        return sigmoid(
            margins.sums(margins.values) / np.maximum(margins.sizes, 1) + self._bias
        )

    def _word_margins(self, vocabulary: pa.Array) -> Lists:
        margins = [np.zeros(0)]
        for chunk in iter_chunks(vocabulary):
            subwords = _hash_subwords(chunk, len(self._rows))
            margins.append(subwords.sums(self._margins[self._rows[subwords.values]]))
        return Lists(np.concatenate(margins), np.arange(len(vocabulary) + 1))


def fit_toxicity(
    sample: Sample,
    *,
    hash_bits: int = 21,
    dimensions: int = 8,
    steps: int = 100,
    learning_rate: float = 0.2,
    weight_decay: float = 3e-6,
    z_score: float = 2.0,
    seed: int = 0,
) -> ToxicityModel:
    """Jointly train the embeddings and softmax on a `labelled_sample` where 1 means toxic.

    Runs `steps` iterations of full-batch Adam on the cross-entropy loss, with `weight_decay`.
    Only a few words determine the label, and the far more numerous rare words could cause
    overfitting. Each subword's learning rate is therefore scaled according to its log odds ratio
    for toxic text minus `z_score` standard errors, and it is only trained if that is positive.
    An empty sample produces a model that classifies nothing as toxic.
    """
    labels = sample.labels
    bags, term_freqs, subwords = _bags_of_subwords(sample.texts, 1 << hash_bits)
    log_odds = _adjusted_log_odds(bags, subwords, labels, 1 << hash_bits, z_score)
    rows = (np.cumsum(log_odds > 0) * (log_odds > 0)).astype(np.int32)
    lr_scale = np.append(0.0, log_odds[log_odds > 0])[:, None]
    lr_scale = (lr_scale / max(lr_scale.max(), 1e-9)) ** 2
    subwords = Lists(rows[subwords.values], subwords.offsets)
    subwords = subwords.where(subwords.values > 0)
    is_informative = (subwords.sizes > 0)[bags.values]
    bags = bags.where(is_informative)
    term_freqs = term_freqs[is_informative]
    text_indices = bags.owners
    word_indices = subwords.owners

    embeddings = np.zeros((len(lr_scale), dimensions))
    output = np.random.default_rng(seed).normal(0, dimensions**-0.5, (dimensions, 2))
    bias = np.log(np.bincount(labels, minlength=2) + [1.0, 0.1])
    optimisers = [
        _Adam(embeddings, learning_rate * lr_scale),
        _Adam(output, learning_rate),
        _Adam(bias, learning_rate),
    ]
    for _ in range(steps if len(labels) else 0):
        direction = output[:, 1] - output[:, 0]
        word_margins = subwords.sums((embeddings @ direction)[subwords.values])
        margins = bags.sums(word_margins[bags.values] * term_freqs) + bias[1] - bias[0]
        errors = (sigmoid(margins) - labels) / len(labels)
        word_grads = np.bincount(
            bags.values, errors[text_indices] * term_freqs, len(word_margins)
        )
        row_grads = np.bincount(
            subwords.values, word_grads[word_indices], len(embeddings)
        )
        gradients = [
            np.outer(row_grads, direction)
            + weight_decay * embeddings / np.maximum(lr_scale, 1e-9),
            np.outer(row_grads @ embeddings, [-1, 1]) + weight_decay * output,
            errors.sum() * np.array([-1, 1]),
        ]
        for optimiser, gradient in zip(optimisers, gradients):
            optimiser.step(gradient)
    return ToxicityModel(rows, embeddings.astype(np.float32), output, bias)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, name: str = "score"
) -> DataFrame:
    """Add column `name` with the probability, from 0 to 1, that the full `text` is toxic.

    Rows are scored on text alone, without a shuffle, so ids may be null or duplicated. Null texts
    and texts without words are scored on the bias only. An existing `name` column is replaced.
    """
    scorer = share(docs.sparkSession, ToxicityScorer(model))

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(scorer.value.scores(texts))

    return docs.withColumn(name, map_texts("text", score_batch, "double"))


class _Adam:
    """Adam optimiser (Kingma and Ba) that updates a parameter array in place."""

    def __init__(self, values: np.ndarray, learning_rate: float | np.ndarray):
        self.values, self.rate = values, learning_rate
        self.mean = self.square = self.steps = 0

    def step(self, gradient: np.ndarray) -> None:
        self.steps += 1
        self.mean = 0.9 * self.mean + 0.1 * gradient
        self.square = 0.99 * self.square + 0.01 * gradient**2
        rms = np.sqrt(self.square / (1 - 0.99**self.steps)) + 1e-12
        self.values -= self.rate * self.mean / (1 - 0.9**self.steps) / rms


def _hash_subwords(vocabulary: pa.Array, n_buckets: int) -> Lists:
    """Return the hash buckets of each `<word>` and its character n-grams."""
    prefix, suffix, separator = pa.array([b"<", b">", b""], pa.large_binary())
    data, offsets = concat_utf8(
        pc.binary_join_element_wise(prefix, vocabulary, suffix, separator)
    )
    # In UTF-8, a character begins at every byte whose high bits are not 10.
    char_offsets = np.append(
        np.flatnonzero(np.frombuffer(data, np.uint8) >> 6 != 2), len(data)
    )
    word_starts = np.searchsorted(char_offsets, offsets)
    counts = np.maximum(np.diff(word_starts)[:, None] - NGRAM_LENGTHS + 1, 0)
    counts = np.column_stack([counts, np.ones(len(counts), np.int64)])
    lengths = np.column_stack(
        [np.tile(NGRAM_LENGTHS, (len(counts), 1)), np.diff(word_starts)]
    )
    starts = concat_ranges(np.repeat(word_starts[:-1], counts.shape[1]), counts.ravel())
    ends = starts + np.repeat(lengths.ravel(), counts.ravel())
    hashes = hash_ranges(data, char_offsets[starts], char_offsets[ends])
    return Lists(
        (hashes & (n_buckets - 1)).astype(np.int32),
        counts_to_offsets(counts.sum(axis=1)),
    )


def _bags_of_subwords(
    texts: pa.Array, n_buckets: int
) -> tuple[Lists, np.ndarray, Lists]:
    """Return each text's distinct words, their relative frequencies, and each word's subwords."""
    bags = []
    term_freqs = [np.zeros(0)]
    terms = [pa.array([], pa.large_binary())]
    for chunk in iter_chunks(texts):
        words = split_words(chunk, ALPHANUMERIC)
        encoded = words.spelled().dictionary_encode()
        distinct, counts = Lists(encoded.indices.to_numpy(), words.offsets).tallied()
        bags.append(distinct)
        term_freqs.append(counts / np.repeat(np.diff(words.offsets), distinct.sizes))
        terms.append(encoded.dictionary.take(distinct.values))
    encoded = pa.concat_arrays(terms).dictionary_encode()
    return (
        Lists(encoded.indices.to_numpy(), Lists.joined(bags).offsets),
        np.concatenate(term_freqs),
        Lists.joined(
            [
                _hash_subwords(vocab_chunk, n_buckets)
                for vocab_chunk in iter_chunks(encoded.dictionary)
            ]
        ),
    )


def _adjusted_log_odds(
    bags: Lists, subwords: Lists, labels: np.ndarray, n_buckets: int, z_score: float
) -> np.ndarray:
    """Return each bucket's log odds ratio for toxic text, minus `z_score` standard errors."""
    is_toxic = np.repeat(labels == 1, bags.sizes)
    bucket_counts = np.zeros((2, n_buckets), np.float32)
    for counts, class_mask in zip(bucket_counts, (~is_toxic, is_toxic)):
        doc_freqs = np.bincount(bags.values[class_mask], minlength=len(subwords.sizes))
        np.add.at(
            counts,
            subwords.values,
            np.repeat(doc_freqs.astype(np.float32), subwords.sizes),
        )
    totals = bucket_counts.sum(axis=1, keepdims=True) + 1
    clean, toxic = (bucket_counts + totals / totals.sum()) / totals
    return np.log(toxic / clean) - z_score * np.sqrt(
        (1 / (bucket_counts + 1)).sum(axis=0)
    )
