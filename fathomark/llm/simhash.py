"""Near-duplicate detection using SimHash (Charikar, 2002) and Golay-code fuzzy hashing.

Each 64-bit fingerprint is split into three segments. At a Hamming distance of up to two, one
segment is identical and the next differs by at most two bits, so `golay` maps it to a codeword
shared by both fingerprints. A blocking key therefore combines a segment with a codeword index of
the next, giving about sixteen 33-bit keys per fingerprint. At a distance of three or four, two
segments differ by at most two bits each, and a key combines a codeword index from each.

Fingerprints are joined on the blocking key and then filtered by exact distance. No match is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    explode,
    expr,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from fathomark.llm import golay
from fathomark.llm.batches import doc_id, map_texts
from fathomark.llm.groups import find_duplicate_groups
from fathomark.operators.skew import spread_join
from fathomark.sources.workspace import materialize

_SEED = 42
# (bit offset, width) of each segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))
_SHINGLES_PER_STEP = 1 << 15


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    bucket_size: int = 128,
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id) for every row, with the fingerprint as a bigint.

    Fingerprints are connected if their Hamming distance is at most `max_distance` (0 to 4).
    `component_id` is the smallest id in the connected component, or null if all its ids are null.
    Texts without words have fingerprint 0 and are matched like any others. `bucket_size` affects
    only the query plan: see `build_fingerprint_edges`.
    """
    grouped_df = _assign_groups(docs, shingle_words, max_distance, bucket_size)
    return grouped_df.selectExpr(
        "identity.doc_id", "fingerprint", "first.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    bucket_size: int = 128,
) -> DataFrame:
    """Keep exactly one row per `find_near_duplicate_groups` group, with all columns unchanged.

    The row with the smallest id is kept, with nulls last and ties broken by text hash. If both
    are equal, an arbitrary one of the tied rows is kept.
    """
    grouped_df = _assign_groups(docs, shingle_words, max_distance, bucket_size)
    counts_df = grouped_df.groupBy(
        "identity", expr("identity = first AS is_first")
    ).count()
    duplicates_df = materialize(counts_df.filter("NOT is_first OR count > 1"))
    keyed_df = docs.select(_row_identity(), struct("*").alias("row"))
    deduped_df = spread_join(keyed_df, duplicates_df, ["identity"], "anti")
    if not (ties_df := duplicates_df.filter("is_first")).isEmpty():
        deduped_ties_df = spread_join(
            keyed_df, ties_df, ["identity"], "semi"
        ).dropDuplicates(["identity"])
        deduped_df = deduped_df.unionByName(deduped_ties_df)
    return deduped_df.select("row.*")


def compute_fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash: the bits set in over half the shingles' XXH64 hashes, counting repeats.

    Words are split on ASCII whitespace, and only A to Z are lower-cased. A text with fewer than
    `shingle_words` words is treated as a single shingle.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = map(xxh64_intdigest, shingles, repeat(_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(chunk := np.fromiter(islice(hashes, _SHINGLES_PER_STEP), "<u8")):
        bit_counts += (
            np.unpackbits(chunk.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(chunk)
    return int(np.packbits(2 * bit_counts > n_shingles).view("<i8")[0])


def generate_blocking_keys(
    fingerprints: np.ndarray, max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield (key, node) batches such that fingerprints within `max_distance` bits share a key."""
    segments = [
        fingerprints >> offset & (1 << width) - 1 for offset, width in _SEGMENTS
    ]
    indices = [golay.nearby_indices(segment) for segment in segments]
    for segment_id, segment in enumerate(segments):
        current_part = (segment[:, None] if max_distance <= 2 else indices[segment_id])[
            :, :, None
        ]
        next_part = indices[(segment_id + 1) % len(segments)][:, None, :]
        keys = (
            segment_id << golay.WORD_BITS | current_part
        ) << golay.INDEX_BITS | next_part
        is_valid = (current_part >= 0) & (next_part >= 0)
        yield pa.record_batch(
            {"key": keys[is_valid], "node": fingerprints[is_valid.nonzero()[0]]}
        )


def build_fingerprint_edges(
    nodes_df: DataFrame, max_distance: int, bucket_size: int
) -> DataFrame:
    """Build edges (a, b) between the distinct fingerprints in `node`.

    The edges give the same connected components as the full set of pairs within `max_distance`.
    Hot keys with more than `bucket_size` fingerprints, as in a large near-duplicate group, skip the
    self-join. Their fingerprints are handled by `_build_midpoint_edges`, which is also exact.
    """

    def add_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from generate_blocking_keys(batch["node"].to_numpy(), max_distance)

    keyed_df = materialize(
        nodes_df.select("node").mapInArrow(add_keys, "key bigint, node bigint")
    )
    key_counts_df = (
        keyed_df.groupBy("key").agg(count("*").alias("size")).filter("size > 1")
    )
    candidates_df = materialize(
        spread_join(keyed_df, materialize(key_counts_df), ["key"])
    )
    is_hot_key = col("size") > bucket_size
    left_df, right_df = (
        candidates_df.filter(~is_hot_key).selectExpr("key", f"node AS {side}")
        for side in "ab"
    )
    pairs_df = left_df.join(right_df.hint("merge"), "key")
    edges_df = pairs_df.filter(f"a < b AND bit_count(a ^ b) <= {max_distance}").select(
        "a", "b"
    )
    hot_nodes_df = candidates_df.filter(is_hot_key).select("node").distinct()
    return edges_df.union(_build_midpoint_edges(hot_nodes_df, max_distance)).distinct()


def _build_midpoint_edges(nodes_df: DataFrame, max_distance: int) -> DataFrame:
    """Build edges for densely clustered fingerprints at a fixed cost per fingerprint.

    Any two matching fingerprints have a 64-bit midpoint in Hamming space. All fingerprints around
    a midpoint (at most 65 for a distance of two) are connected to the smallest one within
    `max_distance // 2` bits of it.
    """
    inner_radius = max_distance // 2
    outer_radius = (max_distance + 1) // 2
    flip_masks = np.array(golay.bit_masks(64, outer_radius), np.uint64).view(np.int64)
    exploded_df = nodes_df.select("node", explode(lit(flip_masks)).alias("flip"))
    hub_candidate = when(bit_count("flip") <= inner_radius, col("node"))
    hub = F.min(hub_candidate).over(Window.partitionBy(expr("node ^ flip")))
    return exploded_df.select(hub.alias("a"), col("node").alias("b")).filter("a != b")


def _row_identity() -> Column:
    """Build the struct that identifies a row. The smallest in a group marks its canonical row."""
    fields = [
        isnull("doc_id").alias("no_id"),
        doc_id(),
        xxhash64("text").alias("text_hash"),
    ]
    return struct(*fields).alias("identity")


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    encoded = texts.cast(pa.large_binary()).to_pylist()
    return pa.array(
        [compute_fingerprint(text, shingle_words) for text in encoded], pa.int64()
    )


def _assign_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, bucket_size: int
) -> DataFrame:
    """Return (identity, fingerprint, first) per row; `first` is its group's minimum identity."""
    if shingle_words < 1 or not 0 <= max_distance <= 4:
        raise ValueError("shingle_words must be positive, and max_distance from 0 to 4")
    fingerprint_fn = partial(_compute_fingerprints, shingle_words=shingle_words)
    node = map_texts(docs.sparkSession, lambda: fingerprint_fn, "bigint").alias("node")
    fingerprints_df = materialize(docs.select(_row_identity(), node))
    agg_exprs = [count("*").alias("n_rows"), F.min("identity").alias("first")]
    nodes_df = materialize(fingerprints_df.groupBy("node").agg(*agg_exprs))
    groups_df = find_duplicate_groups(
        nodes_df, build_fingerprint_edges(nodes_df, max_distance, bucket_size)
    )
    joined_df = spread_join(
        fingerprints_df, groups_df.select("node", "first"), ["node"], "left"
    )
    return joined_df.selectExpr(
        "identity", "node AS fingerprint", "coalesce(first, identity) first"
    )
