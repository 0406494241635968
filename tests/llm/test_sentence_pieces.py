from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from fathomark.llm import inputs, queries, sentence_pieces
from fathomark.llm.sentence_pieces import Codec, Lattice
from fathomark.sources.workspace import literal_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    collect_records,
)

SCORES = {
    "a": -1.3,
    "b": -2.1,
    "ab": -2.9,
    "ba": -3.7,
    "aab": -3.2,
    "abab": -6.5,
    "bb": -1.9,
}
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r▁é梦\U0001f984;)",
    "   ",
    " " * 17,
    "the",
    "ing",
    "in",
    "<s>",
    "<0x41>",
    "aaa",
]


@pytest.fixture(scope="module")
def model_path():
    return inputs.resolve_tokenizer_path(inputs.SENTENCE_PIECES)


@pytest.fixture(scope="module")
def library(model_path):
    return SentencePieceProcessor(model_file=model_path)


@pytest.fixture(scope="module")
def codec(model_path):
    return Codec(Path(model_path).read_bytes())


def best_score(word):
    candidate_scores = (
        s + best_score(word[len(p) :]) for p, s in SCORES.items() if word.startswith(p)
    )
    return max(candidate_scores) if word else 0.0


@settings(deadline=None)
@given(st.lists(st.text("ab", max_size=10)))
def test_unigram_paths_are_optimal_segmentations(words):
    paths = dict(Lattice(SCORES, is_bpe=False).best_paths(words))
    for index, word in enumerate(words):
        assert "".join(paths[index]) == word
        assert sum(map(SCORES.get, paths[index])) == pytest.approx(best_score(word))


def test_each_trie_node_is_scored_once():
    class CountingLattice(Lattice):
        n_nodes = 0

        def _descend(self, path, word):
            self.n_nodes += len(word) + 1 - len(path)
            super()._descend(path, word)

    words = ["abab", "b", "ab", "abba", "ababb", "bb"]
    lattice = CountingLattice(SCORES, is_bpe=False)
    list(lattice.best_paths(words))
    assert lattice.n_nodes == len(
        {word[: n + 1] for word in words for n in range(len(word))}
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
    )
)
def test_encode_and_decode_match_sentencepiece_library(codec, library, texts):
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == [library.encode(text) for text in texts]
    assert codec.decode(ids).to_pylist() == [
        library.decode(token_ids) for token_ids in ids.to_pylist()
    ]


def test_edge_case_documents_round_trip(spark, model_path, library):
    encoded = sentence_pieces.encode(make_edge_case_documents(spark), model_path)
    rows = collect_records(sentence_pieces.decode(encoded, model_path))
    assert len(rows) == len(EDGE_CASE_ROWS)
    for row in rows:
        assert row["ids"] == library.encode(row["text"] or "")
        assert (row["decoded"], row["a.b"]) == (row["text"] or "", "extra")


def test_decode_handles_null_and_out_of_range_ids(spark, model_path, library):
    ids_df = literal_table(
        spark, zip([None, [], [1, 2], [None, -5, 10**6]]), "ids array<int>"
    )
    decoded = [
        row["decoded"]
        for row in collect_records(sentence_pieces.decode(ids_df, model_path))
    ]
    assert decoded == ["", "", "", library.decode([0, 0, 0])]


def test_reports_round_trip_failure_for_literal_whitespace_marker(spark, model_path):
    docs = make_documents(spark, [(1, "a▁b", None), (2, None, None)])
    rows = collect_records(sentence_pieces.encode_and_verify(docs, model_path))
    assert [(row["decoded"], row["round_trip"]) for row in rows] == [
        ("a b", False),
        ("", True),
    ]
    assert (
        collect_records(
            sentence_pieces.encode_and_verify(make_documents(spark, []), model_path)
        )
        == []
    )


def test_sentence_piece_round_trip_query(spark, data_dir, library):
    texts = (
        pq.read_table(f"{data_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    result = (
        queries.sentence_piece_round_trip(spark, data_dir).toArrow().sort_by("doc_id")
    )
    assert result["ids"].to_pylist() == library.encode(texts)
    assert result["decoded"].to_pylist() == texts
