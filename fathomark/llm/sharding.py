"""Consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Each shard has many virtual nodes on a hash ring, and a row is assigned to the first node clockwise
from its key's hash. If that shard is full, the row overflows clockwise to the next with capacity.

Rows are assigned in ring order, so the rows in each arc between two nodes are consecutive. The full
assignment can therefore be computed from per-arc row counts and each row's rank within its arc.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator, Mapping
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from fathomark.operators.ordering import with_running_aggregates
from fathomark.operators.skew import row_hash, spread_join
from fathomark.sources.workspace import literal_table

# A ring position uses only the high bits of a hash, so it is never negative.
_RING_POSITION_BITS = 53
_DROPPED_BITS = 64 - _RING_POSITION_BITS
_RUN_SCHEMA = "arc int, first_row bigint, n_rows bigint, shard int, first_slot bigint"


class HashRing(NamedTuple):
    """Sorted virtual node positions and the shard that owns each. Arc i ends at node i."""

    places: tuple[int, ...]
    shards: tuple[int, ...]

    @classmethod
    def of(cls, n_shards: int, virtual_nodes: int) -> HashRing:
        shard_by_position = {
            xxh64_intdigest(f"{shard}/{node}".encode()) >> _DROPPED_BITS: shard
            for shard in range(n_shards)
            for node in range(virtual_nodes)
        }
        return cls(*zip(*sorted(shard_by_position.items())))

    def with_arcs(self, df: DataFrame) -> DataFrame:
        """Add the `arc` for each `place` by joining on equal-width sectors of a few nodes each."""
        sector_bits = (len(self.places) // 4).bit_length()
        shift = _RING_POSITION_BITS - sector_bits
        offsets = [
            bisect_left(self.places, i << shift) for i in range((1 << sector_bits) + 1)
        ]
        sector_rows = [
            (i, start, self.places[start:end])
            for i, (start, end) in enumerate(pairwise(offsets))
        ]
        schema = "sector bigint, first_arc int, nodes array<bigint>"
        sectors_df = literal_table(df.sparkSession, sector_rows, schema)
        keyed_df = df.withColumn("sector", shiftright("place", shift))
        joined_df = spread_join(
            keyed_df, sectors_df, ["sector"], lookup_rows=len(sector_rows)
        )
        arc = expr("first_arc + size(filter(nodes, node -> node <= place))")
        return joined_df.select(*df.columns, arc.alias("arc"))

    def pour(
        self, arc_sizes: Mapping[int, int], capacities: list[int]
    ) -> Iterator[tuple]:
        """Allocate each arc's rows to shards, yielding one `_RUN_SCHEMA` tuple per contiguous run.

        The number of runs is at most the number of arcs plus the number of shards.
        """
        loads = [0] * len(capacities)
        node = 0
        for arc, size in sorted(arc_sizes.items()):
            # Nodes skipped for earlier rows are still full, so don't revisit them.
            node, n_assigned = max(node, arc), 0
            while n_assigned < size:
                shard = self.shards[node % len(self.shards)]
                if run_length := min(
                    size - n_assigned, capacities[shard] - loads[shard]
                ):
                    yield arc, n_assigned + 1, run_length, shard, loads[shard]
                    loads[shard] += run_length
                    n_assigned += run_length
                else:
                    node += 1


def shard_capacities(n_rows: int, n_shards: int, slack: float) -> list[int]:
    """Split a total capacity of `(1 + slack) * n_rows` across the shards as evenly as possible."""
    base_capacity, remainder = divmod(n_rows + math.ceil(slack * n_rows), n_shards)
    return [base_capacity + (shard < remainder) for shard in range(n_shards)]


def assign_shards(
    df: DataFrame,
    n_shards: int,
    key: str = "doc_id",
    slack: float = 0.0,
    virtual_nodes: int = 512,
) -> DataFrame:
    """Add `shard` (0 to `n_shards - 1`) and `slot`, the zero-based row number within the shard.

    No shard exceeds an even share by more than the fraction `slack`; with no slack, shard sizes
    differ by at most one. Adding a shard reassigns its share of the rows plus some overflow rows;
    more slack reduces the latter. Null keys are hashed like any other key. Rows with the same key
    are assigned in content hash order and overflow like any other rows.
    """
    if n_shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "n_shards and virtual_nodes must be positive, and slack not negative"
        )
    ring = HashRing.of(n_shards, virtual_nodes)
    row = col("row")
    position = shiftrightunsigned(xxhash64(row[key]), _DROPPED_BITS)
    hashed_df = df.select(struct("*").alias("row"), row_hash(df).alias("content"))
    hashed_df = ring.with_arcs(hashed_df.withColumn("place", position))

    arc_sizes = dict(hashed_df.groupBy("arc").count().collect())
    capacities = shard_capacities(sum(arc_sizes.values()), n_shards, slack)
    runs = list(ring.pour(arc_sizes, capacities))
    assigned_df = spread_join(
        with_running_aggregates(hashed_df, ["arc"], ["place", "content"], number="nth"),
        literal_table(df.sparkSession, runs, _RUN_SCHEMA),
        ["arc"],
        condition="nth >= first_row AND nth < first_row + n_rows",
        lookup_rows=len(runs),
    )
    input_cols = [row[name].alias(name) for name in df.drop("shard", "slot").columns]
    return assigned_df.select(
        *input_cols, "shard", expr("first_slot + nth - first_row").alias("slot")
    )


def write_shards(assigned_df: DataFrame, path: str) -> DataFrame:
    """Write the output of `assign_shards` to new `path/shard=N` partitions and read it back.

    Multiple tasks write to each shard. Each writes its rows in `slot` order, with no extra shuffle.
    """
    sorted_df = assigned_df.sortWithinPartitions("shard", "slot")
    sorted_df.write.partitionBy("shard").parquet(path, compression="zstd")
    return assigned_df.sparkSession.read.schema(assigned_df.schema).parquet(path)
