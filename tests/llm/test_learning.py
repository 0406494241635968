"""Tests for shared classifier components: features, optimisation, sampling and calibration."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fathomark.llm import labelled
from fathomark.llm.labelled import SampleLimits
from fathomark.llm.logistic import PlattScaling, minimise, sigmoid
from fathomark.llm.ngrams import HashedNgrams
from fathomark.sources.workspace import literal_table
from tests.llm.support import make_documents, prose, collect_records


@pytest.mark.parametrize("letters_only", [False, True])
@settings(deadline=None)
@given(st.lists(st.text("aB é\n.") | st.text(), min_size=1, max_size=5))
def test_batch_scores_match_single_text_scores_and_feature_matrix(letters_only, texts):
    features = HashedNgrams(5, 3, letters_only, bits=10)
    weights = np.random.default_rng(0).normal(size=(1, 1024))
    batch_scores = features.dot(texts, weights)[:, 0]
    assert batch_scores == pytest.approx(
        [features.dot([text], weights).item() for text in texts]
    )
    assert batch_scores == pytest.approx(
        features.matrix(texts).times(weights[0]), abs=1e-5
    )


def test_minimise_converges_on_ill_conditioned_quadratic():
    curvature = np.array([1.0, 5.0, 30.0])
    optimum = np.array([3.0, -2.0, 0.1])

    def loss_and_gradient(point):
        return curvature @ (point - optimum) ** 2, 2 * curvature * (point - optimum)

    assert minimise(loss_and_gradient, np.zeros(3)) == pytest.approx(optimum, abs=0.02)


def test_platt_scaling_recovers_true_parameters():
    margins = np.repeat(np.linspace(-8, 8, 33), 2)
    labels = np.tile([0.0, 1.0], 33)
    counts = 1000 * np.abs(1 - labels - sigmoid(0.4 * margins - 1))
    assert PlattScaling.fit(margins, labels, counts) == pytest.approx(
        (0.4, -1), abs=0.03
    )
    assert PlattScaling.fit(*np.zeros((3, 0))) == PlattScaling()


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    rows = [(prose(n, 20), int(n < 30)) for n in range(900)]
    rows += [(prose(0, 20), 1)] * 400 + [
        (prose(1, 9000), 0),
        (None, 0),
        ("unlabelled", None),
    ]
    df = literal_table(spark, rows, "text string, label int")
    limits = SampleLimits(200, 12_000)
    sample = labelled.draw_sample(df, limits)
    sizes = sample["text"].str.len().groupby(sample["label"]).agg(["count", "sum"])
    assert sizes["count"][1] == 30 and 3000 < sizes["sum"][0] <= 6000
    assert list(labelled.draw_sample(df.repartition(5), limits)["text"]) == list(
        sample["text"]
    )
    sampled_texts = set(sample["text"])
    n_unsampled = sum(
        label is not None and (text or "") not in sampled_texts for text, label in rows
    )
    assert labelled.exclude_sample(df, sample).count() == n_unsampled


def test_attach_labels_handles_duplicate_invalid_and_unmatched_labels(spark):
    docs = make_documents(spark, [(n, "text", None) for n in (1, 2, 3, 4, 5, None)])
    rows = [(1, 0), (1, 0), (2, 0), (2, 1), (3, None), (4, 7), (None, 1), (9, 1)]
    labels = literal_table(spark, rows, "doc_id bigint, toxic int")
    actual = collect_records(labelled.attach_labels(docs, labels, "toxic"))
    assert sorted((row["doc_id"], row["label"]) for row in actual) == [(1, 0), (2, 1)]
