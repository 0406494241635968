"""Pack documents into fixed-length training sequences using online bin packing.

Each task keeps a fixed number of windows (bins) open and places each piece in the best-fitting one.
If none has space, the fullest window is emitted. This is bounded-space best fit (Csirik and
Johnson, 2001). Only windows still open at the end of a task are shuffled and merged.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import islice
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, crc32, expr, inline
from pyspark.sql.pandas.types import from_arrow_schema

from fathomark.llm.batches import (
    doc_id,
    limit_arrow_batch_size,
    sizes_to_offsets,
    broadcast_factory,
    slice_by_size,
    sanitize_text,
)
from fathomark.llm.byte_bpe import ID_TYPE, Encoder, read_tokenizer_json
from fathomark.llm.word_cache import TEXT_BYTES_PER_CALL
from fathomark.operators.skew import spread_join
from fathomark.sources.workspace import literal_table, materialize

_ID_BYTES = ID_TYPE.itemsize
_PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
_WINDOW_SCHEMA = pa.schema(
    {
        "part": pa.int64(),
        "number": pa.int64(),
        "n_tokens": pa.int64(),
        "pieces": pa.list_(pa.struct(dict.fromkeys(_PIECE_FIELDS, pa.int64()))),
        "ids": pa.binary(),
    }
)
_WINDOWS_PER_BATCH = 512
# Number of partitions whose underfilled windows are merged by a single task.
_PARTS_PER_MERGE = 16


@dataclass(frozen=True)
class PackingConfig:
    """Sequence packing settings.

    A window that would be emitted with more than `max_padding` padding tokens is first filled with
    a prefix of the piece that didn't fit. With `max_padding=length`, only documents longer than a
    sequence are split.
    """

    length: int = 1024
    open_windows: int = 128
    max_padding: int = 8
    end_id: int = 0
    pad_id: int = 0

    def __post_init__(self):
        if self.length < 1 or self.open_windows < 1 or self.max_padding < 0:
            raise ValueError(f"{self} leaves no room to pack")


def pack_documents(
    docs: DataFrame, tokenizer_path: str, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Tokenize and pack documents into one (sequence_id, n_tokens, pieces, ids) row per sequence.

    Sequence ids are consecutive from 0. `ids` holds `config.length` token ids as `ID_TYPE` bytes:
    `n_tokens` document tokens followed by padding. Each entry in `pieces` describes `length` tokens
    taken from position `start` of a document with `doc_tokens` tokens and placed at `offset`.

    Each document ends with `config.end_id`, so an empty or null text yields one token. Every token
    of every input row, including duplicate rows, appears in exactly one piece. The packing depends
    on how `docs` is partitioned, so it is materialised to give all readers the same result.
    """
    spark = docs.sparkSession
    limit_arrow_batch_size(spark)
    get_encoder = broadcast_factory(
        spark, partial(Encoder, read_tokenizer_json(tokenizer_path), config.end_id)
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = best_fit(_tokenize_documents(batches, get_encoder), config)
        return _to_batches(windows, TaskContext.get().partitionId(), config)

    def merge_group(group: pa.Table) -> pa.Table:
        windows = merge_leftovers(list(_iter_pieces(group)), config)
        batches = _to_batches(windows, group["merged_part"][0].as_py(), config)
        return pa.Table.from_batches(batches, _WINDOW_SCHEMA)

    schema = from_arrow_schema(_WINDOW_SCHEMA)
    texts = docs.select(doc_id(), sanitize_text().alias("text"))
    packed = materialize(texts.mapInArrow(pack_partition, schema), codec="zstd")
    is_underfilled = col("n_tokens") < config.length - config.max_padding
    merged_part = expr(f"-1 - part DIV {_PARTS_PER_MERGE}")
    underfilled = packed.where(is_underfilled).withColumn("merged_part", merged_part)
    merged = materialize(
        underfilled.groupBy("merged_part").applyInArrow(merge_group, schema)
    )
    return _assign_sequence_ids(packed.where(~is_underfilled).unionByName(merged))


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece with its `sequence_id`, token `ids` and `ids_crc32` checksum."""
    pieces = sequences.select("sequence_id", inline("pieces"), "ids")
    piece_ids_expr = (
        f"substring(ids, int(`offset` * {_ID_BYTES} + 1), int(length * {_ID_BYTES}))"
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.withColumn("ids", expr(piece_ids_expr)).select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


class Piece(NamedTuple):
    """A contiguous span of a document's token ids, beginning at `start`."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple[Piece, Piece]:
        remainder = self._replace(start=self.start + length, ids=self.ids[length:])
        return self._replace(ids=self.ids[:length]), remainder


@dataclass
class OpenWindow:
    free: int
    pieces: list[Piece] = field(default_factory=list)

    def fill(self, piece: Piece) -> Piece:
        """Append as much of the piece as fits and return the remainder."""
        head, remainder = piece.cut(min(self.free, len(piece.ids)))
        # Copy the ids: a view would keep the whole batch's buffer alive while the window is open.
        self.pieces.append(head._replace(ids=head.ids.copy()))
        self.free -= len(head.ids)
        return remainder


def best_fit(pieces: Iterable[Piece], config: PackingConfig) -> Iterator[OpenWindow]:
    """Pack pieces by best fit, yielding windows as they fill and then the rest, fullest first."""
    free_space = attrgetter("free")
    windows: list[OpenWindow] = []
    for piece in pieces:
        while size := len(piece.ids):
            best_index = bisect_left(windows, size, key=free_space)
            if best_index < len(windows):
                window = windows.pop(best_index)
            elif size >= config.length or len(windows) < config.open_windows:
                window = OpenWindow(config.length)
            else:
                fullest = windows.pop(0)
                if fullest.free > config.max_padding:
                    piece = fullest.fill(piece)
                yield fullest
                continue
            piece = window.fill(piece)
            if window.free:
                insort(windows, window, key=free_space)
            else:
                yield window
    yield from windows


def merge_leftovers(pieces: list[Piece], config: PackingConfig) -> Iterator[OpenWindow]:
    """Repack pieces, longest first. Only the last window may exceed `config.max_padding`."""
    longest_first = sorted(pieces, key=lambda piece: -len(piece.ids))
    remaining_pieces = []
    for window in best_fit(
        longest_first, replace(config, open_windows=len(pieces) + 1)
    ):
        if window.free <= config.max_padding:
            yield window
        else:
            remaining_pieces += window.pieces
    yield from best_fit(remaining_pieces, replace(config, open_windows=1))


def _tokenize_documents(
    batches: Iterator[pa.RecordBatch], get_encoder: Callable[[], Encoder]
) -> Iterator[Piece]:
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch["text"]).to_numpy(), TEXT_BYTES_PER_CALL
        ):
            encoded = get_encoder()(batch["text"][row_slice])
            for document_id, encoded_doc in zip(
                batch["doc_id"][row_slice].to_pylist(), encoded
            ):
                ids = np.frombuffer(encoded_doc.as_buffer(), ID_TYPE)
                yield Piece(document_id, len(ids), 0, ids)


def _to_batches(
    windows: Iterator[OpenWindow], partition_id: int, config: PackingConfig
) -> Iterator[pa.RecordBatch]:
    padding = np.full(config.length, config.pad_id, ID_TYPE)

    def to_row(index: int, window: OpenWindow) -> dict:
        pieces, offset = [], 0
        for piece in window.pieces:
            pieces.append(
                (piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, offset)
            )
            offset += len(piece.ids)
        ids = b"".join([*(piece.ids for piece in window.pieces), padding[offset:]])
        return dict(
            zip(_WINDOW_SCHEMA.names, (partition_id, index, offset, pieces, ids))
        )

    rows = (to_row(index, window) for index, window in enumerate(windows))
    while batch_rows := list(islice(rows, _WINDOWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch_rows, _WINDOW_SCHEMA)


def _iter_pieces(windows: pa.Table) -> Iterator[Piece]:
    for window in windows.sort_by(
        [("part", "ascending"), ("number", "ascending")]
    ).to_pylist():
        ids = np.frombuffer(window["ids"], ID_TYPE)
        for piece in window["pieces"]:
            piece_ids = ids[piece["offset"] :][: piece["length"]]
            yield Piece(piece["doc_id"], piece["doc_tokens"], piece["start"], piece_ids)


def _assign_sequence_ids(windows: DataFrame) -> DataFrame:
    """Assign consecutive sequence ids across partitions.

    Underfilled windows come last in each partition, so removing them leaves no gaps.
    """
    counts = sorted(windows.groupBy("part").count().collect())
    offsets = zip(
        [part for part, _ in counts],
        sizes_to_offsets([count for _, count in counts]).tolist(),
    )
    offsets = literal_table(
        windows.sparkSession, offsets, "part bigint, first_id bigint"
    )
    joined = spread_join(windows, offsets, ["part"], lookup_rows=len(counts))
    return joined.selectExpr(
        "first_id + number AS sequence_id", "n_tokens", "pieces", "ids"
    )
