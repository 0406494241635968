"""Read corpus tables and resolve tokenizer file paths."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

BYTE_BPE = "byte_bpe_50k.json"
SENTENCE_PIECES = "piece_bpe_32k.model"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read `documents`, `labels`, `pages` or `embeddings` without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def read_repartitioned(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read a table with enough partitions for CPU-intensive processing.

    Repartitions across all cores if the input splits would leave at least half of them idle.
    Otherwise the table isn't shuffled.
    """
    df = read_corpus_table(spark, data_dir, table_name)
    n_cores = spark.sparkContext.defaultParallelism
    return df.repartition(n_cores) if 2 * df.rdd.getNumPartitions() <= n_cores else df


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return os.path.join(tokenizer_dir, filename)
