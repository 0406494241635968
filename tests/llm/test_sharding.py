import zlib
from bisect import bisect_right
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import create_map, lit

from fathomark.llm import sharding
from fathomark.llm.__main__ import main
from tests.llm.support import make_documents, make_edge_case_documents, collect_records


def assert_balanced_and_contiguous(rows, n_shards):
    slots = [
        sorted(row["slot"] for row in rows if row["shard"] == n)
        for n in range(n_shards)
    ]
    assert sum(map(len, slots)) == len(rows)
    assert max(map(len, slots)) - min(map(len, slots)) <= 1
    assert all(shard_slots == list(range(len(shard_slots))) for shard_slots in slots)


@pytest.mark.parametrize("slack", [0.0, 0.1])
def test_matches_sequential_hash_ring_assignment(spark, slack):
    keys = spark.range(1003).selectExpr(
        "id doc_id", "shiftrightunsigned(xxhash64(id), 11) at"
    )
    ring = sharding.HashRing.of(5, 4)
    capacities = sharding.shard_capacities(1003, 5, slack)
    expected, loads, n_overflows = {}, Counter(), 0
    for key, position in sorted(keys.collect(), key=lambda row: row.at):
        node = initial_node = bisect_right(ring.places, position)
        while loads[shard := ring.shards[node % 20]] == capacities[shard]:
            node += 1
        expected[key] = shard, loads[shard]
        loads[shard] += 1
        n_overflows += node != initial_node
    assigned = sharding.assign_shards(keys, 5, slack=slack, virtual_nodes=4).collect()
    assert {row.doc_id: (row.shard, row.slot) for row in assigned} == expected
    assert n_overflows > 20


def test_adding_a_shard_causes_near_minimal_reassignment(spark):
    keys = spark.range(20_000).toDF("doc_id")
    before, after = (
        dict(sharding.assign_shards(keys, n).drop("slot").collect()) for n in (8, 9)
    )
    assert sum(before[key] != after[key] for key in before) < 1.5 * 20_000 / 9


def test_preserves_columns_with_edge_case_rows_and_hot_key(spark, tmp_path, any_limits):
    hot_key_rows = [(None, f"text {n % 7}", None) for n in range(300)]
    docs = make_edge_case_documents(spark, hot_key_rows).withColumn(
        "tags", create_map(lit("k"), lit("v"))
    )
    rows = collect_records(
        sharding.write_shards(sharding.assign_shards(docs, 8), f"{tmp_path}/shards")
    )
    assert_balanced_and_contiguous(rows, 8)
    data_columns = docs.drop("shard", "slot").columns
    contents = [
        Counter(str([row[c] for c in data_columns]) for row in t)
        for t in (rows, collect_records(docs))
    ]
    assert contents[0] == contents[1]


def test_fewer_rows_than_shards(spark):
    assert collect_records(sharding.assign_shards(make_documents(spark, []), 8)) == []
    rows = collect_records(sharding.assign_shards(spark.range(3).toDF("doc_id"), 8))
    assert len(rows) == 3
    assert_balanced_and_contiguous(rows, 8)


def test_ring_shards_query_via_cli(spark, data_dir, tmp_path):
    main(["ring_shards", data_dir, f"{tmp_path}/out"])
    rows = pq.read_table(tmp_path / "out").to_pylist()
    assert_balanced_and_contiguous(rows, 8)
    docs = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    texts = {doc["doc_id"]: doc["text"].encode() for doc in docs}
    expected = sorted(
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    )
    assert (
        sorted((row["doc_id"], row["size"], row["text_crc32"]) for row in rows)
        == expected
    )
