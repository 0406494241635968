"""Tests for the toxicity classifier, using nonsense words as synthetic insults."""

import random
import zlib
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from fathomark.llm import queries, text_cnn, toxicity
from fathomark.llm.logistic import PlattScaling, sigmoid
from fathomark.llm.text_cnn import TextCnnConfig, TextCnn
from fathomark.sources.workspace import literal_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    prose,
    collect_records,
)

LABELLED_SCHEMA = "text string, lang string, label int"
INSULTS = ["grolp", "vexwit", "zubbock"]


def make_toxic_text(seed, n_words=60, lang="aa"):
    words = prose(seed, n_words, lang).split()
    rng = random.Random(seed)
    for insult in rng.sample(INSULTS, 2):
        words.insert(rng.randrange(n_words), insult)
    return " ".join(words)


def random_network():
    rng = np.random.default_rng(0)
    config = TextCnnConfig(dimensions=3, bucket_bits=12)
    n_rows = config.hashes_per_word << config.bucket_bits
    shapes = [(n_rows, 3), (9, 3, 3), (9,), (9,), ()]
    return TextCnn(
        config, np.arange(n_rows), *(rng.normal(size=shape) for shape in shapes)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [(prose(n, lang=lang), lang, 0) for n in range(150) for lang in ("aa", "bb")]
    rows += [
        (make_toxic_text(n, lang=lang), lang, 1)
        for n in range(200, 230)
        for lang in ("aa", "bb")
    ]
    rows += [(None, None, 0), ("", "aa", None)]
    return toxicity.fit_toxicity_model(literal_table(spark, rows, LABELLED_SCHEMA))


def test_max_pooling_matches_reference_convolution_on_long_text():
    network, text = random_network(), prose(1, 9000)
    (buckets,) = network.design.buckets([text])
    embeddings = network.embeddings[np.pad(buckets, [(0, 3), (0, 0)])].sum(axis=1)
    activations = [
        (network.filters * embeddings[n : n + 3]).sum(axis=(1, 2)) for n in range(9001)
    ]
    pooled = np.maximum(np.max(activations, axis=0) + network.filter_biases, 0)
    assert network.margins([text]) == pytest.approx(
        [pooled @ network.weights + network.bias]
    )


def test_gradients_match_finite_differences():
    network, texts = random_network(), [prose(2, 12)]
    network.weights /= 20
    argmax_buckets = network.peaks(network.design.buckets(texts)[0])
    word_grads, *dense_grads = network.gradients(argmax_buckets, 1.0)
    embedding_grads = np.zeros_like(network.embeddings)
    np.add.at(embedding_grads, argmax_buckets, word_grads[:, :, None, :])
    for param, gradient in zip(
        [network.embeddings, *network.dense_parts], [embedding_grads, *dense_grads]
    ):
        step = np.random.default_rng(1).normal(0, 1e-7, param.shape)
        loss_before = np.logaddexp(0, -network.margins(texts))
        param += step
        loss_delta = np.logaddexp(0, -network.margins(texts)) - loss_before
        assert loss_delta == pytest.approx([np.sum(gradient * step)], rel=1e-3)


def test_wide_filters_learn_word_order():
    def make_example(n):
        return f"{prose(n, 3)} {'you dolt' if n % 2 else 'dolt you'} {prose(-n, 3)}"

    labels = np.arange(400) % 2
    network = text_cnn.train(
        [make_example(n) for n in range(400)], labels, TextCnnConfig(epochs=6)
    )
    assert (
        (network.margins([make_example(n) for n in range(400, 800)]) > 0) == labels
    ).mean() > 0.95


@pytest.mark.parametrize(
    "rude_stem, mild_stem", [("grol", "gron"), ("vexwitz", "vexwita")]
)
def test_short_and_long_stems_generalise_to_unseen_suffixes(rude_stem, mild_stem):
    def make_example(n):
        suffix = "".join(
            random.Random(n).choices("abcdefghijklm" if n < 200 else "nopqrstuv", k=5)
        )
        return (
            f"{prose(n, 9)} {rude_stem if n % 2 else mild_stem}{suffix} {prose(-n, 9)}"
        )

    labels = np.arange(200) % 2
    network = text_cnn.train([make_example(n) for n in range(200)], labels)
    margins = network.margins([make_example(n) for n in range(200, 400)])
    assert margins[labels == 1].min() > margins[labels == 0].max()


def test_threshold_is_tuned_only_with_enough_positive_examples():
    margins = np.array([-4.0, -2.0])
    labels = np.array([0.0, 1.0])
    large_sample_threshold, small_sample_threshold = (
        toxicity.find_best_threshold(
            PlattScaling(), margins, labels, np.array([50, n]), 0.7
        )
        for n in (50, 1)
    )
    assert sigmoid(-4.0) < large_sample_threshold <= sigmoid(-2.0)
    assert small_sample_threshold == pytest.approx(0.7)


def test_detects_insults_at_any_position_in_unseen_texts(spark, model):
    texts = [
        make_toxic_text(900),
        make_toxic_text(901, lang="bb").upper(),
        f"{prose(5, 30_000)} Grolp, zubbock!",
    ]
    docs = make_edge_case_documents(spark, [(100, text, None) for text in texts])
    rows = collect_records(toxicity.score_toxicity(docs, model))
    assert [row["toxic"] for row in rows] == [False] * len(EDGE_CASE_ROWS) + [True] * 3
    assert all(0 <= row["score"] <= 1 for row in rows)
    assert len({rows[n]["score"] for n in (0, 1, 2, 5)}) == 1
    assert (
        collect_records(toxicity.drop_toxic(docs, model)) == collect_records(docs)[:-3]
    )


def test_language_affects_threshold_but_not_score(spark, model):
    assert model.thresholds.keys() == {"aa", "bb"}
    docs = make_documents(
        spark, [(1, prose(1), lang) for lang in ("aa", "unknown", None)]
    )
    rows = collect_records(
        toxicity.score_toxicity(docs, replace(model, thresholds={"aa": 0.0}))
    )
    assert [(row["threshold"], row["toxic"]) for row in rows] == [
        (0, True),
        *[(0.7, False)] * 2,
    ]
    assert len({row["score"] for row in rows}) == 1


def test_keeps_all_documents_without_labels(spark):
    untrained_model = toxicity.fit_toxicity_model(
        literal_table(spark, [], LABELLED_SCHEMA)
    )
    assert toxicity.drop_toxic(
        make_edge_case_documents(spark), untrained_model
    ).count() == len(EDGE_CASE_ROWS)
    assert (
        collect_records(
            toxicity.score_toxicity(make_documents(spark, []), untrained_model)
        )
        == []
    )


def test_query_ranks_held_out_rows_without_label_leakage(
    spark, tmp_path, larger_data_dir
):
    labels = pd.read_parquet(f"{larger_data_dir}/labels.parquet")
    held_out = np.array(
        [zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in labels["doc_id"]]
    )
    labels.assign(toxic=labels["toxic"].where(~held_out, 1)).to_parquet(
        tmp_path / "labels.parquet"
    )
    docs = pd.read_parquet(f"{larger_data_dir}/documents.parquet")
    docs.assign(lang="xx", source="none").to_parquet(tmp_path / "documents.parquet")
    result, mislabelled_result = (
        queries.document_toxicity(spark, directory)
        .toArrow()
        .sort_by("doc_id")
        .to_pandas()
        for directory in (larger_data_dir, str(tmp_path))
    )
    assert (
        len(result) == len(docs)
        and (result["score"] == mislabelled_result["score"]).all()
    )
    assert (result["predicted"] == (result["score"] >= 0.7)).all()
    eval_df = result.drop(columns="toxic").merge(labels[held_out])
    assert eval_df["held_out"].all()
    clean_scores, toxic_scores = (
        eval_df["score"][eval_df["toxic"] == label].to_numpy() for label in (0, 1)
    )
    assert (np.sign(toxic_scores[:, None] - clean_scores).mean() + 1) / 2 >= 0.85
    assert (toxic_scores >= 0.7).mean() >= 0.6 and (clean_scores >= 0.7).mean() <= 0.02
