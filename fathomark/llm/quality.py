"""Quality filtering with two heuristics on exact text stats and a calibrated n-gram classifier."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from fathomark.llm import labelled as samples
from fathomark.llm.batches import (
    map_texts,
    pack_bytes,
    reduce_segments,
    to_struct_array,
    unpack_bytes,
    with_struct_fields,
)
from fathomark.llm.labelled import SampleLimits
from fathomark.llm.logistic import PlattScaling, fit_logistic
from fathomark.llm.ngrams import HashedNgrams, is_space

# Repetition is detected over sliding windows of 2 ** 3 words.
_WINDOW_DOUBLINGS = 3
_ASSESSMENT_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, base_failed boolean, kept boolean, probability double, grade string"
)
_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))


@dataclass(frozen=True)
class QualityThresholds:
    """Quality filter thresholds.

    To pass, a document needs at least `min_words` words, at most `max_repeat_percent` percent
    repeated words, and a probability of at least `keep`.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    keep: float = 0.5
    high: float = 0.9


@dataclass(frozen=True)
class QualityModel:
    features: HashedNgrams
    weights: np.ndarray
    bias: float
    scaling: PlattScaling = PlattScaling()

    def margins(self, texts: pa.Array) -> np.ndarray:
        return (
            self.features.dot(texts.to_pylist(), self.weights[None])[:, 0] + self.bias
        )


def fit_quality_model(
    labelled: DataFrame,
    limits: SampleLimits = SampleLimits(),
    features: HashedNgrams = HashedNgrams(),
    l2_penalty: float = 0.02,
) -> QualityModel:
    """Train a classifier on (text, label) rows, where 1 is good quality and 0 is poor.

    Fits logistic regression on a sample bounded by `limits` and calibrates it on the other rows.
    With no labels, every probability is 0.5, so only the heuristics affect filtering.
    """
    sample = samples.draw_sample(labelled, limits, reserve=True)
    matrix = features.matrix(sample["text"].tolist())
    model = QualityModel(
        features, *fit_logistic(matrix, sample["label"].to_numpy(float), l2_penalty)
    )

    def compute_margins(texts: pa.Array) -> pa.Array:
        return pa.array(model.margins(texts))

    margin = map_texts(labelled.sparkSession, lambda: compute_margins, "double")
    counts = samples.margin_counts(samples.exclude_sample(labelled, sample), margin)
    return replace(
        model,
        scaling=PlattScaling.fit(
            *samples.margin_counts_to_arrays(counts.toArrow().to_pandas())
        ),
    )


def assess_quality(
    docs: DataFrame,
    model: QualityModel,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add the `compute_text_stats` counts and quality assessment columns.

    `base_failed` flags texts with too few words or too much repetition, including all empty or null
    texts. `probability` is the probability of good quality, which `grade` buckets into low, fair or
    high. `kept` flags texts that pass the heuristics and aren't graded low. A value equal to its
    threshold passes.
    """
    return with_struct_fields(
        docs, _assessment_column(docs.sparkSession, model, thresholds)
    )


def drop_low_quality(
    docs: DataFrame,
    model: QualityModel,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows that `assess_quality` marks as `kept`, without adding columns."""
    return docs.where(_assessment_column(docs.sparkSession, model, thresholds)["kept"])


def compute_text_stats(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute exact statistics for each text, splitting words on ASCII whitespace.

    Counts words, code points within words, the symbols `#*$%&|<>`, non-blank lines that duplicate
    an earlier line, and words covered by an 8-gram that occurs more than once in the text.
    """
    data, offsets = unpack_bytes(texts)
    in_word = ~is_space(data)
    is_boundary = np.diff(in_word, prepend=False, append=False)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_word = in_word[boundaries[:-1]]
    word_ids = (
        pack_bytes(data, boundaries)
        .filter(is_word)
        .dictionary_encode()
        .indices.to_numpy()
    )
    word_offsets = np.searchsorted(boundaries[:-1][is_word], offsets)
    is_char_start = data & 0xC0 != 0x80
    encoded = texts.cast(pa.large_binary()).to_pylist()
    return {
        "n_words": np.diff(word_offsets),
        "word_chars": reduce_segments(np.add, in_word & is_char_start, offsets),
        "n_symbols": reduce_segments(np.add, _IS_SYMBOL[data], offsets),
        "n_dup_lines": np.array(
            [_count_duplicate_lines(text) for text in encoded], np.int64
        ),
        "n_repeat_words": reduce_segments(
            np.add, _is_repeated(word_ids, word_offsets), word_offsets
        ),
    }


def _count_duplicate_lines(text: bytes) -> int:
    lines = list(filter(bytes.strip, text.split(b"\n")))
    return len(lines) - len(set(lines))


def _is_repeated(word_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that repeats within the same text.

    N-grams get collision-free ids by prefix doubling: two are equal if both halves have equal ids.
    """
    n_words = len(word_ids)
    text_indices = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    ngram_ids = pd.factorize(text_indices * n_words + word_ids)[0]
    half_widths = [1 << level for level in range(_WINDOW_DOUBLINGS)]
    for half_width in half_widths:
        ngram_ids = pd.factorize(
            ngram_ids[:-half_width] * n_words + ngram_ids[half_width:]
        )[0]
    # An n-gram that crosses a text boundary has a unique id, so it never counts as a repeat.
    is_repeated = np.zeros(n_words, bool)
    is_repeated[: len(ngram_ids)] = np.bincount(ngram_ids)[ngram_ids] > 1
    for half_width in half_widths:
        is_repeated[half_width:] |= is_repeated[:-half_width].copy()
    return is_repeated


def _assessment_column(
    spark: SparkSession, model: QualityModel, thresholds: QualityThresholds
) -> Column:
    def assess_batch(texts: pa.Array) -> pa.StructArray:
        stats = compute_text_stats(texts)
        n_words = stats["n_words"]
        n_repeats = stats["n_repeat_words"]
        failed = n_words < thresholds.min_words
        failed |= 100 * n_repeats > thresholds.max_repeat_percent * n_words
        probability = model.scaling.probabilities(model.margins(texts))
        grade_index = np.digitize(
            probability, [thresholds.keep, max(thresholds.keep, thresholds.high)]
        )
        return to_struct_array(
            **stats,
            base_failed=failed,
            kept=~failed & (grade_index > 0),
            probability=probability,
            grade=pa.array(["low", "fair", "high"]).take(grade_index),
        )

    return map_texts(spark, lambda: assess_batch, _ASSESSMENT_SCHEMA)
