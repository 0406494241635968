"""Store a corpus as files of token ids, remapped to frequency ranks so common tokens take one byte.

A token directory contains three Parquet tables:

- `tokens`: one file per shard and one row per document, globally sorted by `doc_id`. `control` and
  `data` hold the `vbyte`-encoded ranks of the document's `n_tokens` tokens, and `shard_start` is
  its token offset within its `shard`.
- `ranks`: the `token_id` and `frequency` of every `rank`.
- `shards`: the global token offset of each shard. Written last, so it acts as a completion marker.

Parquet is only a container format. It provides Spark's commit protocol on any file system, and
lets a reader skip to a range of ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, lit, pmod, xxhash64

from fathomark.llm import vbyte
from fathomark.llm.batches import (
    MAX_SLICE_BYTES,
    doc_id,
    sizes_to_offsets,
    pack_bytes,
    slice_by_size,
    unpack_bytes,
)
from fathomark.llm.byte_bpe import ID_TYPE, token_ids
from fathomark.operators.skew import spread_join
from fathomark.sources import files
from fathomark.sources.workspace import literal_table, materialize, scratch_scope

_COMPRESSED_SCHEMA = (
    "doc_id bigint, shard int, n_tokens bigint, control binary, data binary"
)
_RANK_SCHEMA = "rank int, token_id bigint, frequency bigint"
_SHARD_SCHEMA = "shard int, tokens_before bigint"
_SAMPLES_PER_SHARD = 16
# Shards grow rather than exceed this count, which bounds the metadata collected to the driver.
MAX_SHARDS = 200_000


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    eos_token_id: int = 0,
    shard_tokens: int = 1 << 24,
) -> None:
    """Tokenize each text, append `eos_token_id`, and write a token directory to `path`.

    `path` must not exist. Tokens are ranked by corpus frequency, with ties going to the lower id.
    Each shard holds about `shard_tokens` tokens. An empty or null text yields only `eos_token_id`.
    Null document ids sort first, and documents with the same id are ordered by their encoded bytes.
    """
    spark = docs.sparkSession
    files.require_absent(spark, path)
    tokenized = docs.select(
        doc_id(), token_ids(spark, tokenizer_path, eos_token_id).alias("ids")
    )
    n_tokens = expr(f"octet_length(ids) DIV {ID_TYPE.itemsize}")
    with scratch_scope(spark):
        tokenized = materialize(
            tokenized.withColumn("n_tokens", n_tokens), codec="zstd"
        )
        counts = sorted(
            _count_token_frequencies(tokenized).collect(),
            key=lambda row: (-row.frequency, row.token_id),
        )
        ranked_ids = np.array([row.token_id for row in counts], ID_TYPE)
        total_tokens = sum(row.frequency for row in counts)
        boundaries = _compute_shard_boundaries(
            tokenized, max(shard_tokens, total_tokens // MAX_SHARDS)
        )
        # Compress before repartitioning to minimize the shuffle size.
        compressed = _compress_tokens(
            tokenized, ranked_ids, boundaries
        ).repartitionById(len(boundaries) + 1, "shard")
        shard_window = Window.partitionBy("shard").orderBy(
            "doc_id", "n_tokens", "control", "data"
        )
        running_total = F.sum("n_tokens").over(
            shard_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        with_offsets = compressed.withColumn(
            "shard_start", running_total - col("n_tokens")
        )
        materialize(with_offsets, f"{path}/tokens", codec="zstd")
    ranks = [(rank, *row) for rank, row in enumerate(counts)]
    literal_table(spark, ranks, _RANK_SCHEMA).coalesce(1).write.parquet(f"{path}/ranks")
    sizes = sorted(_scan_tokens(spark, path).groupBy("shard").sum("n_tokens").collect())
    shard_offsets = zip(
        [shard for shard, _ in sizes],
        sizes_to_offsets([size for _, size in sizes]).tolist(),
    )
    literal_table(spark, shard_offsets, _SHARD_SCHEMA).coalesce(1).write.parquet(
        f"{path}/shards"
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a token directory as one (doc_id, start, n_tokens, ids) row per document.

    `start` is the document's global token offset, and `ids` holds packed `ID_TYPE` values.
    """
    ranks = (
        spark.read.schema(_RANK_SCHEMA)
        .parquet(f"{path}/ranks")
        .toArrow()
        .sort_by("rank")
    )
    ranked_ids = ranks["token_id"].to_numpy().astype(ID_TYPE)

    @arrow_udf("binary")
    def decode(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for control, data, n_tokens in batches:
            counts = n_tokens.to_numpy()
            for rows in slice_by_size(counts * ID_TYPE.itemsize, MAX_SLICE_BYTES):
                ids = ranked_ids.take(
                    vbyte.decode(control[rows], data[rows], counts[rows])
                )
                yield pack_bytes(ids, sizes_to_offsets(counts[rows]))

    shards = spark.read.schema(_SHARD_SCHEMA).parquet(f"{path}/shards")
    return spread_join(_scan_tokens(spark, path), shards, ["shard"]).select(
        "doc_id",
        expr("tokens_before + shard_start").alias("start"),
        "n_tokens",
        decode("control", "data", "n_tokens").alias("ids"),
    )


def _scan_tokens(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{_COMPRESSED_SCHEMA}, shard_start bigint").parquet(
        f"{path}/tokens"
    )


def _count_token_frequencies(tokenized: DataFrame) -> DataFrame:
    """Return (token_id, frequency), with at most one row per vocabulary entry."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(0, np.int64)
        for batch in batches:
            ids = unpack_bytes(batch["ids"])[0].view(ID_TYPE)
            for start in range(0, len(ids), MAX_SLICE_BYTES):
                counts = np.bincount(
                    ids[start : start + MAX_SLICE_BYTES], minlength=len(totals)
                )
                counts[: len(totals)] += totals
                totals = counts
        seen_ids = np.flatnonzero(totals)
        yield pa.record_batch({"token_id": seen_ids, "frequency": totals[seen_ids]})

    partial_counts = tokenized.select("ids").mapInArrow(
        count_partition, "token_id bigint, frequency bigint"
    )
    return partial_counts.groupBy("token_id").agg(F.sum("frequency").alias("frequency"))


def _compute_shard_boundaries(tokenized: DataFrame, shard_tokens: int) -> np.ndarray:
    """Choose `doc_id` split points from a length-weighted sample of a few documents per shard."""
    hash_bucket = pmod(xxhash64("doc_id"), lit(shard_tokens))
    sample = (
        tokenized.filter(hash_bucket < col("n_tokens") * _SAMPLES_PER_SHARD)
        .select("doc_id")
        .dropna()
    )
    doc_ids = np.sort(sample.distinct().toArrow()["doc_id"].to_numpy())
    return doc_ids[_SAMPLES_PER_SHARD::_SAMPLES_PER_SHARD]


def _compress_tokens(
    tokenized: DataFrame, ranked_ids: np.ndarray, boundaries: np.ndarray
) -> DataFrame:
    id_to_rank = np.zeros(int(ranked_ids.max(initial=0)) + 1, ID_TYPE)
    id_to_rank[ranked_ids] = np.arange(len(ranked_ids))

    def compress_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = batch["n_tokens"].to_numpy()
            doc_ids = batch["doc_id"].fill_null(np.iinfo(np.int64).min).to_numpy()
            shards = np.searchsorted(boundaries, doc_ids, side="right").astype(np.int32)
            for rows in slice_by_size(counts * ID_TYPE.itemsize, MAX_SLICE_BYTES):
                ranks = id_to_rank.take(
                    unpack_bytes(batch["ids"][rows])[0].view(ID_TYPE)
                )
                columns = [batch["doc_id"][rows], shards[rows], counts[rows]]
                names = ["doc_id", "shard", "n_tokens", "control", "data"]
                yield pa.record_batch(
                    [*columns, *vbyte.encode(ranks, counts[rows])], names
                )

    return tokenized.mapInArrow(compress_partition, _COMPRESSED_SCHEMA)
