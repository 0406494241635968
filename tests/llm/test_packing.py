import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from fathomark.llm import packing, queries
from fathomark.llm.packing import PackingConfig, Piece
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    prose,
    collect_records,
)


def make_pieces(sizes):
    return [
        Piece(doc_id, size, 0, np.arange(size)) for doc_id, size in enumerate(sizes)
    ]


def get_piece_sizes(windows):
    return [[len(piece.ids) for piece in window.pieces] for window in windows]


def test_best_fit_emits_the_fullest_window_when_nothing_fits():
    config = PackingConfig(length=10, open_windows=2, max_padding=10)
    windows = packing.best_fit(make_pieces([5, 7, 2, 6, 4, 23]), config)
    assert get_piece_sizes(windows) == [[7, 2], [6, 4], [10], [10], [5, 3]]


def test_best_fit_splits_piece_to_stay_within_max_padding():
    windows = packing.best_fit(
        make_pieces([6, 6, 6]), PackingConfig(10, open_windows=1, max_padding=1)
    )
    assert get_piece_sizes(windows) == [[6, 4], [2, 6]]


@settings(deadline=None)
@given(st.lists(st.integers(1, 70)), st.integers(1, 5), st.integers(0, 4))
def test_packing_preserves_tokens_and_limits_underfilled_windows(
    sizes, open_windows, max_padding
):
    config = PackingConfig(32, open_windows, max_padding)
    for pack, max_underfilled in (
        (packing.best_fit, open_windows),
        (packing.merge_leftovers, 1),
    ):
        windows = list(pack(make_pieces(sizes), config))
        packed_tokens = [
            (p.doc_id, token)
            for window in windows
            for p in window.pieces
            for token in p.ids
        ]
        assert sorted(packed_tokens) == [
            (n, pos) for n, size in enumerate(sizes) for pos in range(size)
        ]
        totals = list(map(sum, get_piece_sizes(windows)))
        assert all(0 < total <= 32 for total in totals)
        assert all(total >= 32 - max_padding for total in totals[:-max_underfilled])


def test_packs_edge_case_documents_across_many_partitions(spark, bpe_path, library_ids):
    extra_rows = [(100 + n, prose(n, 1 + n % 50), "aa") for n in range(300)]
    config = PackingConfig(length=256, open_windows=3, max_padding=4, pad_id=7)
    packed = packing.pack_documents(
        make_edge_case_documents(spark, extra_rows).repartition(20), bpe_path, config
    )

    sequences = collect_records(packed)
    assert sorted(row["sequence_id"] for row in sequences) == list(
        range(len(sequences))
    )
    assert sum(row["n_tokens"] < 252 for row in sequences) <= 2
    for row in sequences:
        padding = np.frombuffer(row["ids"], "<u4")[row["n_tokens"] :]
        assert padding.tolist() == [7] * (256 - row["n_tokens"])
    packed_tokens = Counter(
        (piece["doc_id"], piece["doc_tokens"], *token)
        for piece in collect_records(packing.explode_pieces(packed))
        for token in enumerate(
            np.frombuffer(piece["ids"], "<u4").tolist(), piece["start"]
        )
    )
    encoded = [
        (doc_id, library_ids(text)) for doc_id, text, _ in EDGE_CASE_ROWS + extra_rows
    ]
    assert packed_tokens == Counter(
        (n, len(ids), *pair) for n, ids in encoded for pair in enumerate(ids)
    )


def test_empty_input(spark, bpe_path):
    assert packing.explode_pieces(
        packing.pack_documents(make_documents(spark, []), bpe_path)
    ).isEmpty()


def test_packed_pieces_query(spark, data_dir, library_ids):
    pieces = queries.packed_pieces(spark, data_dir).toArrow().to_pandas()
    texts = (
        pq.read_table(f"{data_dir}/documents.parquet")
        .to_pandas()
        .set_index("doc_id")["text"]
    )
    assert set(pieces["doc_id"]) == set(texts.index)
    for doc_id, group in pieces.sort_values("start").groupby("doc_id"):
        ids = np.array(library_ids(texts[doc_id]), "<u4")
        assert [*group["start"], len(ids)] == [0, *group["length"].cumsum()]
        assert list(group["ids_crc32"]) == list(
            map(zlib.crc32, np.split(ids, group["start"][1:]))
        )
    for _, group in pieces.sort_values("offset").groupby("sequence_id"):
        assert list(group["offset"]) == [0, *group["length"].cumsum()[:-1]]
        assert group["length"].sum() <= 1024
    assert pieces["length"].sum() > 0.99 * 1024 * pieces["sequence_id"].nunique()
