"""Toxicity scoring and filtering with a text CNN classifier and per-language thresholds."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    exp,
    expr,
    lit,
    try_element_at,
)

from fathomark.llm import labelled as samples
from fathomark.llm import text_cnn
from fathomark.llm.batches import map_texts
from fathomark.llm.labelled import SampleLimits
from fathomark.llm.logistic import PlattScaling, sigmoid
from fathomark.llm.text_cnn import TextCnnConfig, TextCnn
from fathomark.sources.workspace import materialize

MAX_LANGUAGES = 1000
# L1 penalty: shifting a threshold by one log-odds unit must avoid this many errors.
_SHIFT_PENALTY = 1.0
_THRESHOLD_SHIFTS = np.linspace(-8, 8, 161)


@dataclass(frozen=True)
class ToxicityModel:
    """A calibrated classifier with per-language `thresholds`.

    Unknown or null languages fall back to `default_threshold`.
    """

    network: TextCnn
    scaling: PlattScaling
    default_threshold: float
    thresholds: Mapping[str, float]


def fit_toxicity_model(
    labelled: DataFrame,
    limits: SampleLimits = SampleLimits(text_bytes=8 << 20),
    config: TextCnnConfig = TextCnnConfig(),
    default_threshold: float = 0.7,
) -> ToxicityModel:
    """Fit a model on (text, lang, label) rows, where label 1 is toxic and 0 is non-toxic.

    The network is trained on a sample capped by `limits`. The remaining rows are used to calibrate
    its scores and then tune a threshold per language, for up to `MAX_LANGUAGES` languages. Scores
    never depend on `lang`. If there are no toxic examples, every score is low.
    """
    sample = samples.draw_sample(labelled, limits, reserve=True)
    network = text_cnn.train(
        sample["text"].tolist(), sample["label"].to_numpy(float), config
    )
    holdout = samples.exclude_sample(
        labelled.withColumn("lang", _language_column()), sample
    )
    counts = materialize(
        samples.margin_counts(
            holdout, _margin_column(holdout.sparkSession, network), "lang"
        )
    )
    if counts.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"the labelled rows have more than {MAX_LANGUAGES} languages")
    counts = counts.toArrow().to_pandas()
    pooled_counts = counts.groupby(["margin", "label"], as_index=False)["count"].sum()
    scaling = PlattScaling.fit(*samples.margin_counts_to_arrays(pooled_counts))
    thresholds = {
        language: find_best_threshold(
            scaling,
            *samples.margin_counts_to_arrays(language_counts),
            default_threshold,
        )
        for language, language_counts in counts.groupby("lang")
    }
    return ToxicityModel(network, scaling, default_threshold, thresholds)


def find_best_threshold(
    scaling: PlattScaling,
    margins: np.ndarray,
    labels: np.ndarray,
    counts: np.ndarray,
    default: float,
) -> float:
    """Return the threshold that minimizes misclassifications, regularized towards `default`."""
    candidates = sigmoid(np.log(default / (1 - default)) + _THRESHOLD_SHIFTS)
    is_flagged = scaling.probabilities(margins) >= candidates[:, None]
    errors = (is_flagged != labels) @ counts
    return float(
        candidates[np.argmin(errors + _SHIFT_PENALTY * np.abs(_THRESHOLD_SHIFTS))]
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score` (0 to 1), the `threshold` for the row's `lang`, and `toxic` (score >= threshold).

    The score depends only on the text, and a toxic passage counts at any position in a long text.
    All texts without letters, including nulls, get the same score.
    """
    new_cols = {
        "score": _score_column(docs.sparkSession, model),
        "threshold": _threshold_column(model),
    }
    return docs.withColumns(new_cols).withColumn("toxic", expr("score >= threshold"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out the rows that `score_toxicity` would flag, leaving the rest unchanged."""
    return docs.where(
        _score_column(docs.sparkSession, model) < _threshold_column(model)
    )


def _language_column() -> Column:
    return col("lang").cast("string")


def _margin_column(spark: SparkSession, network: TextCnn) -> Column:
    def predict_margins(texts: pa.Array) -> pa.Array:
        return pa.array(network.margins(texts.to_pylist()))

    return map_texts(spark, lambda: predict_margins, "double")


def _score_column(spark: SparkSession, model: ToxicityModel) -> Column:
    log_odds = (
        model.scaling.slope * _margin_column(spark, model.network) + model.scaling.shift
    )
    return 1 / (1 + exp(-log_odds))


def _threshold_column(model: ToxicityModel) -> Column:
    entries = [lit(item) for entry in model.thresholds.items() for item in entry]
    language_threshold = try_element_at(
        create_map(*entries).cast("map<string, double>"), _language_column()
    )
    return coalesce(language_threshold, lit(model.default_threshold))
