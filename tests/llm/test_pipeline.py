import numpy as np
import pandas as pd
import pytest

import corpus_pipeline
from tests.llm.support import (
    make_documents,
    make_edge_case_documents,
    prose,
    collect_records,
)
from tests.llm.test_toxicity import make_toxic_text

CLEAN = {n: prose(n, lang="aa" if n % 2 else "bb") for n in range(200)}
TOXIC = {n: make_toxic_text(n, lang="aa" if n % 2 else "bb") for n in range(200, 260)}
NO_LANGUAGE = {301: None, 303: "", 305: "12345 ..."}
DUPLICATES = {401: CLEAN[1], 403: CLEAN[3].upper()}


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory) -> str:
    directory = tmp_path_factory.mktemp("corpus")
    texts = CLEAN | TOXIC | NO_LANGUAGE | DUPLICATES
    docs = pd.DataFrame({"doc_id": texts.keys(), "text": texts.values()})
    docs["lang"] = np.where(docs["doc_id"] % 2, "aa", "bb")
    docs.to_parquet(directory / "documents.parquet")
    # The last ten toxic documents are unlabelled.
    labels = pd.DataFrame(
        {"doc_id": range(250), "toxic": [int(n in TOXIC) for n in range(250)]}
    )
    labels.to_parquet(directory / "labels.parquet")
    return str(directory)


def test_each_stage_produces_expected_output(spark, tmp_path, corpus_dir, library_ids):
    pieces = collect_records(corpus_pipeline.run(spark, corpus_dir, f"{tmp_path}/out"))
    expected_by_stage = [CLEAN | TOXIC | DUPLICATES, CLEAN | DUPLICATES, CLEAN]
    for (name, _), expected in zip(corpus_pipeline.STAGES, expected_by_stage):
        stage_output = pd.read_parquet(tmp_path / "out" / name)
        assert list(stage_output.columns) == ["doc_id", "text", "lang"]
        assert sorted(zip(stage_output["doc_id"], stage_output["text"])) == sorted(
            expected.items()
        )
    tokens_by_doc = {}
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        tokens_by_doc.setdefault(piece["doc_id"], []).extend(
            np.frombuffer(piece["ids"], "<u4").tolist()
        )
    assert tokens_by_doc == {
        doc_id: library_ids(text) for doc_id, text in CLEAN.items()
    }


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_and_empty_input(spark, corpus_dir, name, stage):
    docs = make_edge_case_documents(spark)
    rows = collect_records(stage(spark, docs, corpus_dir))
    assert {9, 20, None, 2**63 - 1} <= {row["doc_id"] for row in rows}
    if name != "packing":
        input_rows = collect_records(docs)
        assert all(row in input_rows for row in rows)
    assert collect_records(stage(spark, make_documents(spark, []), corpus_dir)) == []
