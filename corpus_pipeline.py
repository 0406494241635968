"""Corpus pipeline: language ID, toxicity filtering, near-deduplication and sequence packing.

Each stage takes `(spark, docs, sf_dir)` and processes every row of `docs`. `sf_dir` is the data
directory, whose `documents` and `labels` tables are used to train the classifiers. Filter stages
return the retained rows with all columns unchanged, and empty input produces empty output.

    python corpus_pipeline.py DATA OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from fathomark.llm import language, packing, simhash, toxicity
from fathomark.llm.inputs import BYTE_BPE, read_corpus_table, resolve_tokenizer_path
from fathomark.llm.labelled import attach_labels
from fathomark.session import build_session
from fathomark.sources import files
from fathomark.sources.workspace import materialize, make_scratch_path, scratch_scope


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or has no confident language match."""
    model = language.fit_language_model(read_corpus_table(spark, sf_dir, "documents"))
    return language.drop_unidentified(docs, model)


def keep_civil(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents at or above their language's toxicity threshold.

    Documents with a null language use the default threshold.
    """
    examples, labels = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    model = toxicity.fit_toxicity_model(attach_labels(examples, labels, "toxic"))
    return toxicity.drop_toxic(docs, model)


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate rows and keep the smallest ID in each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences and return one row per piece, with its token `ids`.

    Null or empty text is encoded as just the end-of-text token.
    """
    return packing.explode_pieces(
        packing.pack_documents(docs, resolve_tokenizer_path(BYTE_BPE))
    )


STAGES = [
    ("language_id", keep_identified),
    ("toxicity", keep_civil),
    ("simhash_near_dedup", keep_distinct),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents` and return the final stage's output.

    Each output is written as Parquet to `output_dir/NAME`, or to shared scratch space, and read
    back as the next stage's input. A stage's intermediate files are deleted as soon as it finishes.
    """
    output_dir = output_dir or make_scratch_path(spark, "corpus")
    files.require_absent(spark, output_dir)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope(spark):
            docs = materialize(
                stage(spark, docs, sf_dir), f"{output_dir}/{name}", codec="zstd"
            )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the result of each stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.data, arguments.output)
