"""Labelled text utilities: sample a bounded training set and use the rest for calibration."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    asinh,
    avg,
    broadcast,
    ceil,
    col,
    collect_list,
    lit,
    log2,
    octet_length,
    pmod,
    shiftrightunsigned,
    sinh,
    struct,
    xxhash64,
)

from fathomark.llm.batches import sanitize_text
from fathomark.operators.skew import spread_join
from fathomark.sources.workspace import literal_table

_HASH_RANGE = 1 << 53
# Hold out one in N texts from training so that even a small table has calibration data.
_HOLDOUT_ONE_IN = 5
# Margin histogram resolution near zero. Further out, bin width grows in proportion to the margin.
_BINS_PER_UNIT = 50


@dataclass(frozen=True)
class SampleLimits:
    """Maximum size of a training sample. The budget is split equally across classes."""

    rows: int = 4000
    text_bytes: int = 4 << 20


def attach_labels(docs: DataFrame, labels: DataFrame, label_col: str) -> DataFrame:
    """Join documents to the 0/1 values in `label_col`, exposed as `label`.

    Documents without a 0/1 label are dropped. Conflicting labels resolve to 1.
    """
    label = col(label_col).cast("int")
    valid_labels = (
        labels.where(label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(label).alias("label"))
    )
    return spread_join(docs.drop("label"), valid_labels, ["doc_id"])


def draw_sample(
    labelled: DataFrame, limits: SampleLimits, reserve: bool = False
) -> pd.DataFrame:
    """Return a deduplicated, stratified sample of (text, label, text_hash), sorted by hash.

    The sample fits within `limits` without truncating texts, and is independent of ids and
    partitioning. Null labels and texts larger than an eighth of the per-class byte budget are
    excluded. If `reserve` is set, a fifth of the texts are held out.
    """
    df = _with_text_hash(labelled).select(
        "text", "label", "text_hash", octet_length("text").alias("n")
    )
    if reserve:
        df = df.where(pmod("text_hash", lit(_HOLDOUT_ONE_IN)) != 0)
    # Bucket by log2 of the length to estimate how much of each class is under the text size limit.
    stats = df.groupBy("label", ceil(log2(col("n") + 1)).alias("magnitude"))
    n_texts = approx_count_distinct("text_hash")
    stats = stats.agg(
        n_texts.alias("n_rows"), ceil(n_texts * avg("n")).alias("n_bytes")
    )
    stats = stats.groupBy("label").agg(
        collect_list(struct("magnitude", "n_rows", "n_bytes"))
    )
    class_stats = stats.take(limits.rows + 1)
    if len(class_stats) > limits.rows:
        raise ValueError(
            f"there are more classes than the {limits.rows} rows of the sample"
        )
    max_rows, max_bytes = (
        n // max(len(class_stats), 1) for n in (limits.rows, limits.text_bytes)
    )
    max_magnitude = max(max_bytes // 8, 1).bit_length() - 1
    rates = []
    for label, buckets in class_stats:
        eligible = [bucket for bucket in buckets if bucket.magnitude <= max_magnitude]
        n_rows = sum(b.n_rows for b in eligible)
        n_bytes = sum(b.n_bytes for b in eligible)
        rates.append(
            (label, min(1.0, max_rows / max(n_rows, 1), max_bytes / max(n_bytes, 1)))
        )

    schema = f"label {df.schema['label'].dataType.simpleString()}, rate double"
    df = df.join(broadcast(literal_table(df.sparkSession, rates, schema)), "label")
    is_sampled = shiftrightunsigned("text_hash", 11) < col("rate") * _HASH_RANGE
    sampled_df = (
        df.where(is_sampled & (col("n") < 1 << max_magnitude)).drop("rate").distinct()
    )
    sample = sampled_df.toArrow().to_pandas().sort_values(["text_hash", "label"])
    by_class = sample.groupby("label")["n"]
    within_limits = (by_class.cumcount() < max_rows) & (by_class.cumsum() <= max_bytes)
    return sample[within_limits].drop(columns="n")


def exclude_sample(labelled: DataFrame, sample: pd.DataFrame) -> DataFrame:
    """Return the labelled rows whose text is not in the sample."""
    hashes = literal_table(
        labelled.sparkSession, zip(sample["text_hash"]), "text_hash bigint"
    )
    return _with_text_hash(labelled).join(broadcast(hashes), "text_hash", "anti")


def margin_counts(df: DataFrame, margin: Column, *keys: str) -> DataFrame:
    """Build a margin histogram with columns (keys, label, margin, count).

    Each key and label has at most a few hundred bins, regardless of the row count.
    """
    binned = sinh(F.round(asinh(margin) * _BINS_PER_UNIT) / _BINS_PER_UNIT)
    scored = df.select(*keys, "label", binned.alias("margin"))
    return scored.groupBy(*scored.columns).count()


def margin_counts_to_arrays(counts: pd.DataFrame) -> list[np.ndarray]:
    """Convert collected `margin_counts` to margin, label and count arrays in deterministic order."""
    ordered = counts.sort_values(["margin", "label", "count"])
    return [ordered[name].to_numpy(float) for name in ("margin", "label", "count")]


def _with_text_hash(labelled: DataFrame) -> DataFrame:
    df = labelled.where("label IS NOT NULL").withColumn("text", sanitize_text())
    return df.withColumn("text_hash", xxhash64("text"))
