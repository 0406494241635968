"""A convolutional text classifier in NumPy (Kim, 2014) over hashed word embeddings.

A word's embedding is the sum of several embedding rows. Two come from different hashes of the word,
which limits the impact of a single collision (Svenstrup, Hansen and Winther, 2017). The rest come
from prefixes of several lengths, which it shares with its inflected forms and compounds. Filters of
several widths are convolved over the whole text and max-pooled, and a weighted sum of the pooled
activations gives the text's margin (logit).

Max pooling propagates a gradient to only one position per filter, so a randomly initialised network
rarely finds the few discriminative words in a long text. The network is therefore initialised from
the words that are significantly more frequent in the positive class (compare Li et al., 2017).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from fathomark.llm.batches import MAX_SLICE_BYTES, slice_by_size
from fathomark.llm.logistic import sigmoid
from fathomark.llm.ngrams import Characters, Words, mix_hashes

_WORDS_PER_STEP = 4096


@dataclass(frozen=True)
class TextCnnConfig:
    """Architecture and training hyperparameters. Each width has one filter per dimension."""

    dimensions: int = 16
    widths: tuple[int, ...] = (1, 2, 3)
    bucket_bits: int = 20
    stem_lengths: tuple[int, ...] = (4, 5, 6, 7)
    epochs: int = 3
    batch_size: int = 16
    learning_rate: float = 0.05
    seed: int = 1

    @property
    def hashes_per_word(self) -> int:
        return 2 + len(self.stem_lengths)

    def buckets(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Return the hash buckets of every word (a lower-cased run of letters) in each text."""
        text_buckets = []
        for row_slice in slice_by_size(
            np.array([len(text) for text in texts]), MAX_SLICE_BYTES
        ):
            words = Words(Characters.of(texts[row_slice]).letters())
            word_hashes = words.hashes()
            stem_hashes = map(words.hashes, self.stem_lengths)
            hashes = np.column_stack(
                [word_hashes, mix_hashes(word_hashes), *stem_hashes]
            )
            buckets = (hashes >> (64 - self.bucket_bits)).astype(np.int32)
            buckets += (
                np.arange(self.hashes_per_word, dtype=np.int32) << self.bucket_bits
            )
            text_buckets += np.split(buckets, words.offsets[1:-1])
        return text_buckets


@dataclass
class TextCnn:
    """A text CNN with its learned parameters.

    `row_of` maps each bucket to a row of `embeddings`; out-of-vocabulary buckets share the zero row.
    `filters` has shape (filter, word, dimension), with narrower filters zero-padded.
    """

    design: TextCnnConfig
    row_of: np.ndarray
    embeddings: np.ndarray
    filters: np.ndarray
    filter_biases: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def margins(self, texts: Sequence[str]) -> np.ndarray:
        """Return each text's log odds of label 1, under the training sample's class balance."""
        peak_rows = (self.peaks(buckets) for buckets in self.design.buckets(texts))
        return np.array([self.forward(rows)[0] for rows in peak_rows], float)

    def peaks(self, buckets: np.ndarray) -> np.ndarray:
        """Return the embedding row indices of each filter's max-activation window in one text."""
        n_filters, width, dimensions = self.filters.shape
        rows = np.zeros((len(buckets) + width, buckets.shape[1]), np.intp)
        rows[: len(buckets)] = self.row_of.take(buckets)
        max_positions = np.zeros(n_filters, np.intp)
        max_activations = np.full(n_filters, -np.inf)
        for start in range(0, len(buckets) + 1, _WORDS_PER_STEP):
            chunk = rows[start : start + _WORDS_PER_STEP + width - 1]
            word_vectors = self.embeddings.take(chunk.T, axis=0).sum(axis=0)
            windows = sliding_window_view(word_vectors.ravel(), width * dimensions)[
                ::dimensions
            ].copy()
            activations = self.filters.reshape(n_filters, -1) @ windows.T
            chunk_argmax = activations.argmax(axis=1)
            chunk_max = activations[np.arange(n_filters), chunk_argmax]
            max_positions = np.where(
                chunk_max > max_activations, start + chunk_argmax, max_positions
            )
            max_activations = np.maximum(chunk_max, max_activations)
        return rows[max_positions[:, None] + np.arange(width)]

    def forward(self, peak_rows: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Return (margin, pooled activations, input windows) for one text's `peak_rows`."""
        windows = self.embeddings[peak_rows].sum(axis=2)
        pooled = np.maximum(
            np.einsum("fwd,fwd->f", windows, self.filters) + self.filter_biases, 0
        )
        return float(pooled @ self.weights + self.bias), pooled, windows

    def gradients(self, peak_rows: np.ndarray, label: float) -> list[np.ndarray]:
        """Return one text's log-loss gradients for the words at `peak_rows`, then `dense_parts`."""
        margin, pooled, windows = self.forward(peak_rows)
        error = sigmoid(margin) - label
        conv_grad = error * self.weights * (pooled > 0)
        conv_grad_3d = conv_grad[:, None, None]
        return [
            conv_grad_3d * self.filters,
            conv_grad_3d * windows,
            conv_grad,
            error * pooled,
            error,
        ]

    @property
    def dense_parts(self) -> list[np.ndarray]:
        return [self.filters, self.filter_biases, self.weights, self.bias]


def train(
    texts: Sequence[str], labels: np.ndarray, config: TextCnnConfig = TextCnnConfig()
) -> TextCnn:
    """Minimise log loss with mini-batch AdaGrad. With no texts, every margin is well below zero."""
    rng = np.random.default_rng(config.seed)
    buckets = config.buckets(texts)
    network = _init_network(buckets, labels, config, rng)
    filter_mask = network.filters != 0
    accumulators = [np.full_like(param, 0.01) for param in network.dense_parts]
    row_accumulators = np.full(len(network.embeddings), 1.0)
    for _ in range(config.epochs):
        order = rng.permutation(len(texts))
        for start in range(0, len(order), config.batch_size):
            batch = order[start : start + config.batch_size]
            peak_rows = np.array([network.peaks(buckets[i]) for i in batch])
            word_grads, *dense_grads = map(
                np.array, zip(*map(network.gradients, peak_rows, labels[batch]))
            )
            dense_grads[0] *= filter_mask
            for param, accumulator, grads in zip(
                network.dense_parts, accumulators, dense_grads
            ):
                grad = grads.sum(axis=0)
                accumulator += grad**2
                param -= config.learning_rate * grad / np.sqrt(accumulator)
            rows, inverse = np.unique(peak_rows, return_inverse=True)
            row_grads = np.zeros((len(rows), config.dimensions))
            np.add.at(
                row_grads, inverse.reshape(peak_rows.shape), word_grads[..., None, :]
            )
            row_accumulators[rows] += (row_grads**2).sum(axis=1)
            step_sizes = (
                (rows > 0) * config.learning_rate / np.sqrt(row_accumulators[rows])
            )
            network.embeddings[rows] -= step_sizes[:, None] * row_grads
    return network


def _init_network(
    buckets: list[np.ndarray],
    labels: np.ndarray,
    config: TextCnnConfig,
    rng: np.random.Generator,
) -> TextCnn:
    """Initialise the network so that its pooled activations count distinct discriminative words.

    Each discriminative bucket is embedded along one dimension, detected by one filter per width.
    """
    counts = np.zeros((2, config.hashes_per_word << config.bucket_bits), np.int32)
    for words, label in zip(buckets, labels):
        distinct_words = words[np.unique(words[:, 0], return_index=True)[1]]
        np.add.at(counts[int(label)], distinct_words.ravel(), 1)
    vocab = np.flatnonzero(counts[0] + counts[1] > 1)
    bucket_to_row = np.zeros(counts.shape[1], np.int32)
    bucket_to_row[vocab] = 1 + np.arange(len(vocab))
    dimensions = config.dimensions
    embeddings = np.vstack(
        [np.zeros(dimensions), rng.normal(0, 0.002, (len(vocab), dimensions))]
    )
    log_ratios = _significant_log_ratios(*counts[:, vocab]) / config.hashes_per_word
    embeddings[bucket_to_row[vocab], vocab % dimensions] += log_ratios

    widths = np.repeat(config.widths, dimensions)
    filter_mask = (np.arange(widths.max()) < widths[:, None])[:, :, None]
    one_hot = np.tile(np.eye(dimensions), (len(config.widths), 1))[:, None, :]
    noise = rng.normal(0, 0.01, (len(widths), widths.max(), dimensions))
    filters = (one_hot + noise) * filter_mask
    weights = np.full(len(widths), 1 / len(config.widths))
    params = [embeddings, filters, np.zeros(len(widths)), weights, np.array(-3.0)]
    return TextCnn(
        config, bucket_to_row, *(param.astype(np.float32) for param in params)
    )


def _significant_log_ratios(
    neg_counts: np.ndarray, pos_counts: np.ndarray
) -> np.ndarray:
    """Return each bucket's log frequency ratio, or 0 unless it is large and significant.

    The significance threshold grows with the number of buckets to correct for multiple testing.
    """
    pos_rate = (pos_counts.sum() + 1) / (pos_counts.sum() + neg_counts.sum() + 2)
    totals = pos_counts + neg_counts
    log_likelihood_ratio = pos_counts * np.log(
        np.maximum(pos_counts, 1) / (totals * pos_rate)
    )
    log_likelihood_ratio += neg_counts * np.log(
        np.maximum(neg_counts, 1) / (totals * (1 - pos_rate))
    )
    log_ratio = np.log((pos_counts / pos_rate + 1) / (neg_counts / (1 - pos_rate) + 1))
    return np.where(
        (log_likelihood_ratio > np.log(len(totals) + 1)) & (log_ratio > 1.5),
        log_ratio,
        0,
    )
