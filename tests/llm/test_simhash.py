import random
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from fathomark.llm import golay, queries, simhash
from fathomark.sources.workspace import literal_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    prose,
    collect_records,
)

ALL_BITS = 2**64 - 1


def reference_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [words[n : n + 3] for n in range(max(len(words) - 2, bool(words)))]
    hashes = np.array(
        [xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_groups(values, has_edge):
    """Map each value to its connected component using pairwise comparison."""
    groups = []
    for value in values:
        adjacent = [
            group for group in groups if any(has_edge(value, other) for other in group)
        ]
        groups = [group for group in groups if group not in adjacent]
        groups.append(frozenset([value]).union(*adjacent))
    return {value: group for group in groups for value in group}


def within_hamming_distance(max_distance):
    return lambda a, b: ((a ^ b) & ALL_BITS).bit_count() <= max_distance


def reference_components(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text, *_ in rows]
    groups = brute_force_groups(
        {fp for _, fp in fingerprints}, within_hamming_distance(2)
    )

    def get_min_doc_id(group):
        return min(
            (n for n, fp in fingerprints if fp in group and n is not None), default=None
        )

    return [(doc_id, fp, get_min_doc_id(groups[fp])) for doc_id, fp in fingerprints]


def test_weight_distribution_matches_golay_code():
    data_bits = np.arange(4096) << 11
    weights = Counter(
        np.bitwise_count(data_bits | golay._syndromes(data_bits)).tolist()
    )
    assert weights == {
        0: 1,
        7: 253,
        8: 506,
        11: 1288,
        12: 1288,
        15: 506,
        16: 253,
        23: 1,
    }


def test_words_within_two_bits_always_share_an_index():
    # The code is linear, so testing one word per syndrome covers all words.
    words = np.arange(2048) ^ 0x5A5A5A
    indices = golay.nearby_indices(words)[:, :, None]
    for flip_mask in golay.bit_masks(23, 2):
        flipped_indices = golay.nearby_indices(words ^ flip_mask)[:, None, :]
        assert ((indices == flipped_indices) & (indices >= 0)).any(axis=(1, 2)).all()


@settings(max_examples=500, deadline=None)
@given(st.integers(0, ALL_BITS), st.sets(st.integers(0, 63), min_size=1, max_size=4))
def test_similar_fingerprints_share_a_blocking_key(fingerprint, flips):
    pair = np.array(
        [fingerprint, fingerprint ^ sum(1 << bit for bit in flips)], np.uint64
    ).view(np.int64)
    keys = np.concatenate(
        [batch["key"] for batch in simhash.generate_blocking_keys(pair, len(flips))]
    )
    assert len(set(keys)) < len(keys)


@pytest.mark.parametrize(
    "max_distance, bucket_size", [(2, 1000), (2, 3), (1, 1), (3, 6)]
)
def test_connected_components_match_brute_force(spark, max_distance, bucket_size):
    rng = random.Random(1)
    centres = [rng.getrandbits(64) for _ in range(3)]
    variants = [
        c ^ sum(1 << bit for bit in rng.sample(range(0, 64, 2), 4))
        for c in centres * 120
    ]
    nodes = set(
        np.array(variants + [n ^ 2 for n in variants[:30]], np.uint64)
        .view(np.int64)
        .tolist()
    )
    nodes_df = literal_table(spark, zip(nodes), "node bigint")
    edges_df = simhash.build_fingerprint_edges(nodes_df, max_distance, bucket_size)
    edges = set(map(frozenset, edges_df.collect()))
    expected = brute_force_groups(nodes, within_hamming_distance(max_distance))
    assert 10 < len(set(expected.values())) < len(nodes) - 10
    assert brute_force_groups(nodes, lambda a, b: {a, b} in edges) == expected


def test_groups_edge_case_documents_and_duplicates(spark, any_limits):
    base_text = prose(9, 1500)
    duplicates = [(100 + n, base_text, "aa") for n in range(60)] + [
        (50, base_text.upper(), "aa")
    ]
    duplicates += [(200 + n, f"{base_text} {prose(n, 3)}", "aa") for n in range(30)] + [
        (None, base_text, None)
    ]
    docs = make_edge_case_documents(spark, duplicates)
    expected = reference_components(EDGE_CASE_ROWS + duplicates)
    actual = simhash.find_near_duplicate_groups(docs).collect()
    assert Counter(
        (n, fp & ALL_BITS, group_id) for n, fp, group_id in actual
    ) == Counter(expected)
    assert len({fp for _, fp, group_id in expected if group_id == 50}) > 1


def test_deduplication_keeps_one_unmodified_row_per_group(spark):
    docs = make_edge_case_documents(
        spark, [(None, prose(6), "aa"), (30, prose(5), "bb")]
    )
    deduplicated = collect_records(simhash.drop_near_duplicates(docs))
    # The three texts with no words form one group, and one row with doc_id 20 is a duplicate.
    expected_ids = [n for n, *_ in EDGE_CASE_ROWS if n not in (1, 2, 20)] + [20, 20]
    assert Counter(row["doc_id"] for row in deduplicated) == Counter(expected_ids)
    input_rows = collect_records(docs)
    assert all(row in input_rows for row in deduplicated)


def test_empty_input(spark):
    assert (
        collect_records(simhash.find_near_duplicate_groups(make_documents(spark, [])))
        == []
    )


def test_simhash_groups_query(spark, data_dir):
    docs = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    expected = reference_components(zip(docs["doc_id"], docs["text"]))
    expected = sorted(
        (doc_id, f"{fp:016x}", group_id) for doc_id, fp, group_id in expected
    )
    assert sorted(queries.simhash_groups(spark, data_dir).collect()) == expected
