import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fathomark.llm import byte_bpe, inputs, queries, token_files, vbyte
from fathomark.llm.word_cache import ID_LIST_TYPE, WordCache
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    prose,
    collect_records,
)

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0  　'sté梦1.!,-Z",
    "<|endoftext|>",
    "'ll",
    "  ",
]


@pytest.fixture(scope="module")
def encoder(bpe_path):
    return byte_bpe.Encoder(byte_bpe.read_tokenizer_json(bpe_path), end_id=0)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, library_ids, texts):
    encoded = encoder(pa.array(texts)).to_pylist()
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoded] == list(
        map(library_ids, texts)
    )


def test_rejects_tokenizer_that_crosses_word_boundaries():
    with pytest.raises(ValueError, match="plain byte-level"):
        byte_bpe.read_tokenizer_json(inputs.resolve_tokenizer_path("word_bpe_49k.json"))


@pytest.mark.parametrize("max_bytes, n_asked", [(0, 4), (1000, 2)])
def test_full_word_cache_increases_misses_without_changing_ids(max_bytes, n_asked):
    cache_misses = []
    data = np.frombuffer(b"a bb bb", np.uint8)

    def encode_as_lengths(words):
        cache_misses.extend(words)
        return pa.array([[len(word)] for word in words.to_pylist()], ID_LIST_TYPE)

    cache = WordCache(encode_as_lengths, max_bytes)
    for _ in range(2):
        ids = cache.encode(data, np.array([0, 7, 7]), np.array([1, 4]))
        assert ids.to_pylist() == [[1, 3, 3], []]
    assert len(cache_misses) == n_asked


def test_vbyte_encoded_layout():
    control, data = vbyte.encode(
        np.array([7, 0x0102, 0x010203, 0x01020304, 9]), np.array([5])
    )
    assert control.to_pylist() == [bytes([0b11_10_01_00, 0])]
    assert data.to_pylist() == [bytes([7, 2, 1, 3, 2, 1, 4, 3, 2, 1, 9, 0, 0, 0])]


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 300) | st.integers(0, 2**32 - 1)), min_size=1))
def test_vbyte_round_trips_full_batch_and_single_list(lists):
    values, counts = sum(lists, []), np.array([len(values) for values in lists])
    control, data = vbyte.encode(np.array(values, "<u4"), counts)
    assert vbyte.decode(control, data, counts).tolist() == values
    assert vbyte.decode(control[-1:], data[-1:], counts[-1:]).tolist() == lists[-1]


def test_edge_case_documents_round_trip_through_sorted_shards(
    spark, tmp_path, bpe_path, library_ids
):
    extra_rows = [(100 + n * 37 % 200, prose(n), "aa") for n in range(200)]
    docs = make_edge_case_documents(spark, extra_rows)
    path = str(tmp_path / "tokens")
    token_files.write_token_files(docs, path, bpe_path, shard_tokens=4000)

    stored = collect_records(token_files.read_token_files(spark, path))
    stored.sort(key=lambda row: row["start"])
    actual = [
        (row["doc_id"], *np.frombuffer(row["ids"], "<u4").tolist()) for row in stored
    ]
    expected = [
        (doc_id, *library_ids(text)) for doc_id, text, _ in EDGE_CASE_ROWS + extra_rows
    ]
    assert Counter(actual) == Counter(expected)
    assert [row["start"] for row in stored] == [
        0,
        *np.cumsum([len(r) - 1 for r in actual[:-1]]),
    ]

    shards = [
        pq.read_table(file) for file in sorted(tmp_path.glob("tokens/tokens/*.parquet"))
    ]
    doc_ids_on_disk = pa.concat_tables(shards)["doc_id"].to_pylist()
    assert len(shards) > 3
    assert (
        doc_ids_on_disk
        == [row["doc_id"] for row in stored]
        == [None, *sorted(doc_ids_on_disk[1:])]
    )

    counts = Counter(token for _, *ids in expected for token in ids)
    ranks = pq.read_table(f"{path}/ranks").sort_by("rank")
    assert ranks["token_id"].to_pylist() == sorted(
        counts, key=lambda t: (-counts[t], t)
    )
    with pytest.raises(FileExistsError):
        token_files.write_token_files(docs, path, bpe_path)


def test_empty_input(spark, tmp_path, bpe_path):
    token_files.write_token_files(
        make_documents(spark, []), f"{tmp_path}/tokens", bpe_path
    )
    assert (
        collect_records(token_files.read_token_files(spark, f"{tmp_path}/tokens")) == []
    )


def test_ranked_token_files_query(spark, data_dir, library_ids):
    expected, start = [], 0
    for row in (
        pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    ):
        ids = np.array(library_ids(row["text"]), "<u4")
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(queries.ranked_token_files(spark, data_dir).collect()) == expected
