"""A text classifier that feeds mean-pooled character n-gram embeddings into a linear softmax layer.

Based on Joulin et al., "Bag of Tricks for Efficient Text Classification" (2016). Each word is represented as a bag
of n-grams, so an unseen misspelling still shares most of its embeddings with the word seen in training.
"""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pitchledger.llm.batches import (
    TokenizedTexts,
    slice_by_bytes,
    sizes_to_offsets,
    segment_indices,
    segment_sums,
    split_words,
)

NGRAM_SIZES = range(3, 8)
BUCKET_BITS = 22
NGRAM_MULTIPLIER = np.uint32(0x9E3779B1)
VOCABULARY_SLICE_BYTES = 1 << 18
# A predictive n-gram is only one of hundreds in a text, so its embedding needs a large norm to affect the mean.
EVIDENCE_GAIN = 30.0


class SubwordBags(NamedTuple):
    """Bag-of-subwords encoding of texts. Vocabulary entry i has the n-grams `buckets[offsets[i]:offsets[i + 1]]`.

    `sizes` is the total n-gram count of each text, with a minimum of 1.
    """

    words: TokenizedTexts
    buckets: np.ndarray
    offsets: np.ndarray
    sizes: np.ndarray

    def renumbered(self, bucket_to_row: np.ndarray) -> SubwordBags:
        """Return a copy with buckets remapped through `bucket_to_row`, dropping those that map to a negative."""
        mapped = bucket_to_row[self.buckets]
        valid_indices = np.flatnonzero(mapped >= 0)
        return self._replace(
            buckets=mapped[valid_indices],
            offsets=np.searchsorted(valid_indices, self.offsets),
        )

    def average(self, bucket_values: np.ndarray) -> np.ndarray:
        """Average `bucket_values` over each text's n-grams."""
        return (
            self.words.totals(segment_sums(bucket_values[self.buckets], self.offsets))
            / self.sizes
        )

    def spread(self, text_grads: np.ndarray, n_buckets: int) -> np.ndarray:
        """Backpropagate gradients from texts to buckets. This is the transpose of `average`."""
        word_grads = np.repeat(text_grads / self.sizes, self.words.sizes)
        vocab_grads = np.bincount(
            self.words.codes, word_grads, len(self.words.vocabulary)
        )
        return np.bincount(
            self.buckets, np.repeat(vocab_grads, np.diff(self.offsets)), n_buckets
        )


def _hash_ngrams(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated n-gram hashes and the n-gram count per word. Spaces mark word boundaries."""
    stripped = pc.ascii_trim(pc.utf8_lower(vocabulary), string.punctuation)
    lengths = pc.utf8_length(stripped).to_numpy() + 2
    padded = (
        f" {'  '.join(stripped.to_numpy(zero_copy_only=False))}{' ' * NGRAM_SIZES[-1]}"
    )
    characters = np.frombuffer(padded.encode("utf-32-le"), np.uint32)
    offsets = sizes_to_offsets(lengths)
    hashes = np.zeros((NGRAM_SIZES[-1] + 1, offsets[-1]), np.uint32)
    for size, prefix_hash in enumerate(hashes[:-1]):
        hashes[size + 1] = (
            (prefix_hash ^ (prefix_hash >> 15)) + characters[size : size + offsets[-1]]
        ) * NGRAM_MULTIPLIER
    remaining_chars = np.repeat(offsets[1:], lengths) - np.arange(offsets[-1])
    in_word_hashes = hashes[NGRAM_SIZES[0] :].T[remaining_chars[:, None] >= NGRAM_SIZES]
    return in_word_hashes >> (32 - BUCKET_BITS), np.maximum(
        lengths[:, None] + 1 - NGRAM_SIZES, 0
    ).sum(axis=1)


def build_subword_bags(texts: pa.Array) -> SubwordBags:
    """Extract the n-grams of every word, after lowercasing and stripping surrounding punctuation."""
    words = split_words(texts)
    slices = list(slice_by_bytes(words.vocabulary, VOCABULARY_SLICE_BYTES)) or [
        slice(0)
    ]
    buckets, counts = map(
        np.concatenate,
        zip(*(_hash_ngrams(words.vocabulary[vocab_slice]) for vocab_slice in slices)),
    )
    return SubwordBags(
        words, buckets, sizes_to_offsets(counts), np.maximum(words.totals(counts), 1)
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


class SubwordModel(NamedTuple):
    """Subword classifier parameters.

    `rows` maps each bucket to a row of `embeddings`, or to -1 for the zero vector. `output` has one column per label.
    """

    rows: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def classify(self, bags: SubwordBags) -> np.ndarray:
        """Return class probabilities. Both layers are linear, so the output layer is applied before mean pooling."""
        logits = [
            bags.average(bucket_logits)
            for bucket_logits in (self.embeddings @ self.output).T
        ]
        return _softmax(np.column_stack(logits) + self.bias)

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        return self.classify(build_subword_bags(texts).renumbered(self.rows))[:, 1]


def _compute_log_ratio_bounds(
    bags: SubwordBags, labels: np.ndarray, z_score: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets associated with label 1 and their lower confidence bounds, scaled by `EVIDENCE_GAIN`.

    The bound is the log ratio of the two classes' relative document frequencies, minus `z_score` standard errors.
    """
    doc_freqs = np.zeros((2, 1 << BUCKET_BITS), np.int32)
    counts = np.diff(bags.offsets)
    for label, codes in zip(
        labels, np.split(bags.words.codes, bags.words.offsets[1:-1])
    ):
        doc_freqs[
            label, bags.buckets[segment_indices(bags.offsets[codes], counts[codes])]
        ] += 1
    candidates = np.flatnonzero(doc_freqs[1] > 1)
    negative, positive = doc_freqs[:, candidates] + 0.5
    n_negative, n_positive = np.bincount(labels, minlength=2) + 1
    bound = np.log(positive / n_positive * n_negative / negative) - z_score * np.sqrt(
        1 / positive + 1 / negative
    )
    return candidates[bound > 0], EVIDENCE_GAIN * bound[bound > 0]


def train(
    texts: pa.Array,
    labels: np.ndarray,
    embedding_dim: int = 8,
    steps: int = 80,
    learning_rate: float = 0.1,
    l2_penalty: float = 1e-4,
    z_score: float = 1.5,
    seed: int = 0,
) -> SubwordModel:
    """Jointly fit the embeddings and softmax layer to 0/1 `labels`, using Adam and balanced class weights.

    N-grams with stronger evidence for label 1 are regularized less, and those with no evidence keep a zero embedding.
    Otherwise the model would overfit to incidental words when given a few hundred examples. With no training
    examples, predictions favour label 0.
    """
    bags = build_subword_bags(texts)
    selected_buckets, scales = _compute_log_ratio_bounds(bags, labels, z_score)
    bucket_to_row = np.full(1 << BUCKET_BITS, -1, np.int32)
    bucket_to_row[selected_buckets] = np.arange(len(selected_buckets))
    bags = bags.renumbered(bucket_to_row)
    targets = np.eye(2)[labels]
    sample_weights = 0.5 / np.bincount(labels)[labels, None]

    unscaled_embeddings = np.zeros((len(selected_buckets), embedding_dim))
    bias = np.array([1.0, -1.0])
    output = np.random.default_rng(seed).normal(
        0, embedding_dim**-0.5, (embedding_dim, 2)
    )
    parameters = [unscaled_embeddings, output, bias]
    moments = [np.zeros((2, *param.shape)) for param in parameters]
    for step in range(1, steps + 1):
        embeddings = unscaled_embeddings * scales[:, None]
        errors = (
            SubwordModel(bucket_to_row, embeddings, output, bias).classify(bags)
            - targets
        ) * sample_weights
        bucket_grads = np.outer(
            bags.spread(errors[:, 1], len(selected_buckets)), [-1, 1]
        )
        gradients = [
            bucket_grads @ output.T * scales[:, None]
            + l2_penalty * unscaled_embeddings,
            embeddings.T @ bucket_grads + l2_penalty * output,
            errors.sum(axis=0),
        ]
        step_size = learning_rate * (1 - step / (steps + 1))
        for param, gradient, (first_moment, second_moment) in zip(
            parameters, gradients, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.05 * (gradient**2 - second_moment)
            param -= (
                step_size
                * first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-12)
            )
    return SubwordModel(
        bucket_to_row, unscaled_embeddings * scales[:, None], output, bias
    )
