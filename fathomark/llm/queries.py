"""Predefined corpus queries. Each takes (spark, data_dir) and reads full tables.

Tokenizer files are loaded from the directory set in the TOKENIZER_DIR environment variable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    size,
)

from fathomark.llm import (
    embedding_dedup,
    language,
    packing,
    quality,
    sentence_pieces,
    sharding,
    simhash,
    site_templates,
    token_files,
    toxicity,
)
from fathomark.llm.inputs import (
    BYTE_BPE,
    SENTENCE_PIECES,
    read_corpus_table,
    read_repartitioned,
    resolve_tokenizer_path,
)
from fathomark.llm.labelled import attach_labels
from fathomark.sources.workspace import make_scratch_path

N_SHARDS = 8
TOXIC_SCORE = 0.7


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether `doc_id` hashes to the given fold. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def ranked_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files and read back each document's offset, length and checksum."""
    path = make_scratch_path(spark, "token-files")
    docs = read_corpus_table(spark, data_dir, "documents")
    token_files.write_token_files(docs, path, resolve_tokenizer_path(BYTE_BPE))
    stored = token_files.read_token_files(spark, path)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing the site template and other boilerplate."""
    extracted = site_templates.extract_main_text(
        read_repartitioned(spark, data_dir, "pages")
    )
    n_chars = length("text").cast("bigint").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars, "n_template_blocks")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash fingerprint and near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_repartitioned(spark, data_dir, "documents")
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute text stats and assess quality using heuristics and a model trained on the labels."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    labelled = attach_labels(
        docs, read_corpus_table(spark, data_dir, "labels"), "quality"
    )
    texts = read_repartitioned(spark, data_dir, "documents").select("doc_id", "text")
    return quality.assess_quality(texts, quality.fit_quality_model(labelled)).drop(
        "text"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language, holding out a fifth of the documents from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = language.fit_language_model(docs.filter(~_in_fold(0, 5)))
    texts = read_repartitioned(spark, data_dir, "documents")
    flagged = texts.select("doc_id", _in_fold(0, 5).alias("held_out"), "text")
    return language.identify_language(flagged, model).drop("text")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into 1,024-token sequences and return each piece's sequence and offset."""
    docs = read_repartitioned(spark, data_dir, "documents")
    return packing.explode_pieces(
        packing.pack_documents(docs, resolve_tokenizer_path(BYTE_BPE))
    ).drop("ids")


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate embeddings per label by cosine similarity, marking one per group kept."""
    return embedding_dedup.find_near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings")
    )


def ring_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as eight shards whose row counts differ by at most one, and list the rows."""
    assigned = sharding.assign_shards(
        read_corpus_table(spark, data_dir, "documents"), N_SHARDS
    )
    stored = sharding.write_shards(assigned, make_scratch_path(spark, "shards"))
    text_bytes = coalesce("text", lit("")).cast("binary")
    return stored.select(
        "doc_id",
        (octet_length(text_bytes).cast("bigint") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def sentence_piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each text with SentencePiece and report whether it round-trips."""
    docs = read_repartitioned(spark, data_dir, "documents").select("doc_id", "text")
    encoded = sentence_pieces.encode_and_verify(
        docs, resolve_tokenizer_path(SENTENCE_PIECES)
    )
    n_tokens = size("ids").cast("bigint").alias("n_tokens")
    return encoded.select("doc_id", "ids", n_tokens, "decoded", "round_trip")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out a third of the documents from training.

    `predicted` uses a single global threshold; `toxic` uses the per-language `threshold`.
    """
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang"
    )
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~_in_fold(1, 3))
    model = toxicity.fit_toxicity_model(attach_labels(docs, train_labels, "toxic"))
    held_out = _in_fold(1, 3).alias("held_out")
    predicted = (col("score") >= TOXIC_SCORE).cast("int").alias("predicted")
    scored = toxicity.score_toxicity(
        read_repartitioned(spark, data_dir, "documents"), model
    )
    return scored.select("doc_id", held_out, "score", predicted, "threshold", "toxic")
