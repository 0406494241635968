"""Language identification using error-correcting output codes (Dietterich and Bakiri, 1995).

Each language has a codeword, with one binary n-gram classifier per bit. A text is assigned the
language whose codeword minimises the loss against the predicted bits. Each bit's loss is weighted
by how reliably its classifier recognises that language (Escalera, Pujol and Radeva, 2010).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from fathomark.llm.batches import map_texts, to_struct_array, with_struct_fields
from fathomark.llm.labelled import SampleLimits, draw_sample
from fathomark.llm.logistic import fit_logistic, sigmoid
from fathomark.llm.ngrams import HashedNgrams

UNDETERMINED = "und"
LETTER_NGRAMS = HashedNgrams(
    longest_words=0, letters_only=True, length_power=0.5, bits=16
)
_PREDICTION_SCHEMA = "lang_pred string, score double, ambiguous boolean"
_N_RANDOM_CODEBOOKS = 100


def build_codebook(n_classes: int) -> np.ndarray:
    """Build one +1/-1 codeword per class, well separated in Hamming distance.

    Uses an exhaustive code when there are few classes, otherwise the best of several random codes.
    """
    if n_classes < 2:
        return np.ones((n_classes, 0))
    n_bits = math.ceil(10 * math.log2(n_classes))
    if 2 ** (n_classes - 1) - 1 <= n_bits:
        split_masks = np.arange(1, 2 ** (n_classes - 1))
        return 2.0 * (split_masks >> np.arange(n_classes)[:, None] & 1) - 1
    balanced_splits = np.tile(2.0 * (np.arange(n_classes)[:, None] % 2) - 1, n_bits)
    rng = np.random.default_rng(0)
    candidates = (
        rng.permuted(balanced_splits, axis=0) for _ in range(_N_RANDOM_CODEBOOKS)
    )
    return max(candidates, key=least_distance)


def least_distance(codewords: np.ndarray) -> float:
    """Return the minimum pairwise Hamming distance between codewords."""
    distances = (codewords.shape[1] - codewords @ codewords.T) / 2
    return distances[np.triu_indices(len(codewords), 1)].min(initial=codewords.shape[1])


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier based on error-correcting output codes.

    `codewords` and `bit_weights` have one row per language; `weights` and `biases` have one per bit.
    """

    languages: list[str]
    codewords: np.ndarray
    bit_weights: np.ndarray
    features: HashedNgrams
    weights: np.ndarray
    biases: np.ndarray

    def probabilities(self, texts: list[str]) -> np.ndarray:
        """Return each text's language probabilities as a softmax of the negated weighted losses."""
        margins = self.features.dot(texts, self.weights) + self.biases
        losses = np.logaddexp(0, -margins) @ (self.bit_weights * (self.codewords > 0)).T
        losses += np.logaddexp(0, margins) @ (self.bit_weights * (self.codewords < 0)).T
        return np.exp(-losses - np.logaddexp.reduce(-losses, axis=1, keepdims=True))

    def identify(self, texts: pa.Array, min_score_gap: float) -> pa.StructArray:
        texts = texts.to_pylist()
        has_letter = np.array([any(map(str.isalpha, text)) for text in texts])
        # Prepend two zero columns to serve as the top two when no language has a positive score.
        scores = np.pad(
            self.probabilities(texts) * has_letter[:, None], [(0, 0), (2, 0)]
        )
        second_best, best = np.sort(scores, axis=1)[:, -2:].T
        labels = pa.array([UNDETERMINED, UNDETERMINED, *self.languages])
        return to_struct_array(
            lang_pred=labels.take(scores.argmax(axis=1)),
            score=np.minimum(best, 1.0),
            ambiguous=(best == 0) | (best - second_best < min_score_gap),
        )


def fit_language_model(
    docs: DataFrame,
    limits: SampleLimits = SampleLimits(),
    features: HashedNgrams = LETTER_NGRAMS,
    l2_penalty: float = 0.002,
) -> LanguageModel:
    """Train on the `text` and non-null `lang` of a sample of `docs` bounded by `limits`."""
    sample = draw_sample(
        docs.select("text", col("lang").cast("string").alias("label")), limits
    )
    languages, classes = np.unique(sample["label"].to_numpy(), return_inverse=True)
    codewords = build_codebook(len(languages))
    n_bits = codewords.shape[1]
    matrix = features.matrix(sample["text"].tolist())
    # Zero out n-grams with no letters (those of an empty text), as they carry no language signal.
    matrix.values[np.isin(matrix.columns, features.matrix([""]).columns)] = 0
    sample_weight = (
        (len(classes) / len(languages) / np.bincount(classes))[classes]
        if n_bits
        else 1.0
    )
    weights = np.zeros((n_bits, matrix.width), np.float32)
    biases = np.zeros(n_bits)
    reliability = np.zeros(codewords.shape)
    for bit, signs in enumerate(codewords[classes].T):
        weights[bit], biases[bit] = fit_logistic(
            matrix, (signs + 1) / 2, l2_penalty, sample_weight
        )
        agreement = sigmoid(signs * (matrix.times(weights[bit]) + biases[bit]))
        reliability[:, bit] = np.bincount(classes, agreement)
    # Scale so that two codewords' losses differ by roughly the mean margin of their differing bits.
    scale = n_bits / max(least_distance(codewords), 1)
    bit_weights = scale * reliability / reliability.sum(axis=1, keepdims=True)
    return LanguageModel(
        languages.tolist(), codewords, bit_weights, features, weights, biases
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, min_score_gap: float = 0.1
) -> DataFrame:
    """Add `lang_pred`, `score` (0 to 1) and `ambiguous` columns, computed from the text only.

    A prediction is ambiguous if the top two scores differ by less than `min_score_gap`. Ties go to
    the language that sorts first. Null texts and texts with no letters get `und` with score 0 and
    are marked ambiguous, as are all texts if the model has no languages.
    """
    return with_struct_fields(
        docs, _predict_language(docs.sparkSession, model, min_score_gap)
    )


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_score_gap: float = 0.1
) -> DataFrame:
    """Filter out rows that `identify_language` marks as ambiguous, without adding columns."""
    return docs.filter(
        ~_predict_language(docs.sparkSession, model, min_score_gap)["ambiguous"]
    )


def _predict_language(
    spark: SparkSession, model: LanguageModel, min_score_gap: float
) -> Column:
    return map_texts(
        spark,
        lambda: lambda texts: model.identify(texts, min_score_gap),
        _PREDICTION_SCHEMA,
    )
