import zlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fathomark.llm import language, queries
from tests.llm.support import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    make_documents,
    make_edge_case_documents,
    prose,
    collect_records,
)


def make_labelled_examples(seeds, n_words=40):
    return [
        (seed, prose(seed, n_words, lang), lang) for seed in seeds for lang in SYLLABLES
    ]


@pytest.fixture(scope="module")
def model(spark):
    greek_rows = [
        (n, prose(n).translate(str.maketrans("tkmrao", "θκμραω")), "dd")
        for n in range(20)
    ]
    rows = make_labelled_examples(range(30)) + greek_rows + EDGE_CASE_ROWS[:9]
    return language.fit_language_model(make_documents(spark, rows))


@pytest.mark.parametrize(
    "n_classes, distance", [(2, 1), (4, 4), (5, 8), (12, 13), (100, 18)]
)
def test_codebook_meets_min_distance_and_has_no_constant_bits(n_classes, distance):
    codewords = language.build_codebook(n_classes)
    assert language.least_distance(codewords) >= distance
    assert (np.abs(codewords.sum(axis=0)) < n_classes).all()


def test_identifies_short_unseen_texts_with_one_inverted_classifier(model):
    _, texts, languages = zip(*make_labelled_examples(range(100, 130), n_words=8))
    for inverted_bit in range(-1, len(model.biases)):
        signs = np.where(np.arange(len(model.biases)) == inverted_bit, -1, 1)
        weights = model.weights * signs[:, None]
        biases = model.biases * signs
        corrupted_model = replace(model, weights=weights, biases=biases)
        assert corrupted_model.identify(pa.array(texts), 0.1).field(
            0
        ).to_pylist() == list(languages)


def test_tie_is_ambiguous_and_resolves_to_first_language(model):
    zero_model = replace(model, weights=0 * model.weights, biases=0 * model.biases)
    zero_model = replace(zero_model, bit_weights=np.ones_like(model.bit_weights))
    (prediction,) = zero_model.identify(pa.array(["text"]), 0.1).to_pylist()
    assert prediction == {
        "lang_pred": "aa",
        "score": pytest.approx(0.25),
        "ambiguous": True,
    }


def test_edge_case_documents(spark, model):
    docs = make_edge_case_documents(spark)
    rows = collect_records(language.identify_language(docs, model))
    assert [row["doc_id"] for row in rows if row["lang_pred"] == "und"] == [0, 1, 2, 5]
    assert [row["lang_pred"] for row in rows[9:]] == ["aa"] * 4 + ["bb", "aa", "aa"]
    assert all(0 <= row["score"] <= 1 for row in rows)
    unambiguous = [
        original
        for original, row in zip(collect_records(docs), rows)
        if not row["ambiguous"]
    ]
    assert collect_records(language.drop_unidentified(docs, model)) == unambiguous
    assert 7 <= len(unambiguous) <= len(rows) - 4


@pytest.mark.parametrize(
    "rows, answer", [([], ("und", 0.0, True)), ([(1, "", "xx")], ("xx", 1.0, False))]
)
def test_fewer_than_two_languages(spark, rows, answer):
    model = language.fit_language_model(make_documents(spark, rows))
    prediction = language.identify_language(
        make_documents(spark, [(1, "word", None)]), model
    ).first()
    assert prediction[3:] == answer
    assert (
        collect_records(language.identify_language(make_documents(spark, []), model))
        == []
    )


def test_query_is_accurate_on_held_out_rows_without_label_leakage(
    spark, tmp_path, larger_data_dir
):
    docs = (
        pq.read_table(f"{larger_data_dir}/documents.parquet")
        .sort_by("doc_id")
        .to_pandas()
    )
    held_out = np.array(
        [zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in docs["doc_id"]]
    )
    mislabelled_docs = docs.assign(lang=docs["lang"].mask(held_out, "wrong"))
    mislabelled_docs.to_parquet(tmp_path / "documents.parquet")
    result = (
        queries.document_languages(spark, str(tmp_path))
        .toArrow()
        .sort_by("doc_id")
        .to_pandas()
    )
    assert (result["held_out"] == held_out).all()
    assert (result["lang_pred"] == docs["lang"])[held_out].mean() >= 0.98
    assert result["ambiguous"].mean() <= 0.01
