"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from fathomark.sources.workspace import literal_table

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string"
# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ta ko mi ra na su to ke".split(),
    "bb": "sch ung ber lich ö ein tz pf".split(),
    "cc": "да ро ви ны ско ть ле му".split(),
}
# Names that could collide with the operators' internal columns.
CONFLICTING_COLUMNS = "row added label node key ids score kept shard slot identity first _slice a.b".split()


def prose(seed: int, n_words: int = 60, lang: str = "aa") -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return " ".join(words) + "."


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two  WORDS\n",
    "123 456 !!! ---",
    "  it's  naïve　 \n\n É \U0001f600 梦\x00\x1c x\u0085 ",
    "before <|endoftext|>  after",
    "z" * 3000,
    prose(1, 60_000),
]
# Includes null, duplicate and boundary ids, and an exact duplicate row.
EDGE_CASE_ROWS = [
    *((doc_id, text, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)),
    (None, prose(2), "aa"),
    (20, prose(3), "aa"),
    (20, prose(3), "aa"),
    (20, prose(4, lang="bb"), "bb"),
    (-(2**63), prose(5), "zz"),
    (2**63 - 1, prose(6), "aa"),
]


def make_documents(spark, rows) -> DataFrame:
    return literal_table(spark, rows, DOCUMENTS_SCHEMA)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each column in `CONFLICTING_COLUMNS` that `df` doesn't already have."""
    extra_cols = [
        lit("extra").alias(name)
        for name in CONFLICTING_COLUMNS
        if name not in df.columns
    ]
    return df.select("*", *extra_cols)


def make_edge_case_documents(spark, extra_rows=()) -> DataFrame:
    return with_conflicting_columns(
        make_documents(spark, [*EDGE_CASE_ROWS, *extra_rows])
    )


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()
