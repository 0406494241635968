import re
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fathomark.llm import quality, queries
from fathomark.sources.workspace import literal_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    prose,
    collect_records,
)

LABELLED_SCHEMA = "text string, label int"
TEXT_FRAGMENTS = [
    *"ab é#|\n\t\x0b\x1c\xa0\U0001f600",
    "a b ",
    "a a a a ",
    "\nline\n",
    "1 2 3 4 5 6 7 8 ",
]


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(words[n : n + 8]) for n in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        n + k for n, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


def make_low_quality_text(seed):
    """Generate low-quality text (all caps or pipe-delimited) that passes the heuristic rules."""
    return (
        prose(seed).upper().replace(" ", "!! ")
        if seed % 2
        else prose(seed).replace(" ", " | ")
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [(prose(n), 1) for n in range(150)] + [
        (make_low_quality_text(n), 0) for n in range(40)
    ]
    return quality.fit_quality_model(
        literal_table(spark, [*rows, (None, 0), ("", None)], LABELLED_SCHEMA)
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join), min_size=1
    )
)
def test_text_stats_match_reference_implementation(texts):
    counts = quality.compute_text_stats(pa.array(["skipped", *texts])[1:])
    assert pa.table(counts).to_pylist() == list(map(plain_counts, texts))


def test_drops_unseen_low_quality_text_and_keeps_unseen_prose(spark, model):
    rows = [
        (n, make_low_quality_text(n) if n % 3 == 0 else prose(n), None)
        for n in range(1000, 1090)
    ]
    retained_rows = collect_records(
        quality.drop_low_quality(make_documents(spark, rows), model)
    )
    assert [row["doc_id"] for row in retained_rows] == [
        n for n in range(1000, 1090) if n % 3
    ]


def test_edge_case_documents_and_rule_boundaries(spark, model):
    repeated = f"{prose(7, 15)} {prose(7, 15)}"
    boundary_texts = [
        prose(8, 19),
        prose(8, 20),
        f"{repeated} {prose(9, 69)}",
        f"{repeated} {prose(9, 70)}",
    ]
    docs = make_edge_case_documents(
        spark, [(100, text, None) for text in boundary_texts]
    )
    rows = collect_records(quality.assess_quality(docs, model))
    assert len(rows) == len(EDGE_CASE_ROWS) + 4
    assert [row["base_failed"] for row in rows[-4:]] == [True, False, True, False]
    assert [row["kept"] for row in rows[:3] + rows[-4:]] == [False] * 4 + [
        True,
        False,
        True,
    ]
    for row in rows:
        assert plain_counts(row["text"]).items() <= row.items()
        assert 0 <= row["probability"] <= 1 and row["added"] == "extra"


def test_falls_back_to_heuristic_rules_without_labels(spark):
    untrained_model = quality.fit_quality_model(
        literal_table(spark, [], LABELLED_SCHEMA)
    )
    rows = collect_records(
        quality.assess_quality(make_edge_case_documents(spark), untrained_model)
    )
    assert all(
        row["probability"] == 0.5 and row["kept"] != row["base_failed"] for row in rows
    )
    assert (
        collect_records(
            quality.assess_quality(make_documents(spark, []), untrained_model)
        )
        == []
    )


def test_document_quality_query(spark, larger_data_dir):
    result = queries.document_quality(spark, larger_data_dir).toArrow()
    docs = pq.read_table(f"{larger_data_dir}/documents.parquet")
    labels = pq.read_table(f"{larger_data_dir}/labels.parquet")
    rows = result.join(docs, "doc_id").join(labels, "doc_id").to_pylist()
    assert len(rows) == len(docs)
    assert all(plain_counts(row["text"]).items() <= row.items() for row in rows)
    eval_rows = [
        row for row in rows if row["quality"] is not None and not row["base_failed"]
    ]
    assert sum(row["kept"] == row["quality"] for row in eval_rows) >= 0.99 * len(
        eval_rows
    )
