"""SentencePiece encoding and decoding, using a Viterbi search that reuses shared word prefixes.

Text is normalised, which replaces spaces with markers, and split into words at those markers. The
distinct words are sorted, which is equivalent to a depth-first traversal of their trie. A prefix's
forward scores don't depend on what follows it, so each word reuses the scores of the prefix it
shares with the previous word and computes only the rest.

For a unigram model, the best path maximises the sum of piece scores. A BPE model's scores are only
merge ranks, so maximising their sum would give different ids from those used in training. However,
a piece sequence is the BPE encoding if and only if every adjacent pair re-encodes to itself
(Berglund and van der Merwe, 2023), so for BPE the search allows only those transitions. In both
cases the ids match the SentencePiece library, which is used only to load the model and normalise.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce
from sentencepiece import SentencePieceProcessor

from fathomark.llm.batches import (
    MAX_SLICE_BYTES,
    map_texts,
    sizes_to_offsets,
    broadcast_factory,
    slice_by_size,
    to_struct_array,
    unpack_bytes,
    with_struct_fields,
)
from fathomark.llm.word_cache import ID_LIST_TYPE, TEXT_BYTES_PER_CALL, WordCache

SPACE_MARKER = "▁"
# An out-of-vocabulary character scores this much below the lowest-scoring piece.
_UNKNOWN_TOKEN_PENALTY = 10.0
_PAIR_CACHE_SIZE = 1 << 18


def encode(docs: DataFrame, model_path: str) -> DataFrame:
    """Add `ids`, the token ids of `text` as an int array. Empty or null text gives an empty array."""
    spark = docs.sparkSession
    model_bytes = Path(model_path).read_bytes()
    ids = map_texts(
        spark,
        lambda: Codec(model_bytes).encode,
        "array<int>",
        slice_bytes=TEXT_BYTES_PER_CALL,
    )
    return docs.withColumn("ids", ids)


def decode(encoded_df: DataFrame, model_path: str) -> DataFrame:
    """Add `decoded`, the text decoded from `ids`.

    A null array decodes to an empty string. Null or out-of-range ids decode as the unknown token.
    """
    model_bytes = Path(model_path).read_bytes()
    get_codec = broadcast_factory(encoded_df.sparkSession, lambda: Codec(model_bytes))

    @arrow_udf("string")
    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            for row_slice in slice_by_size(
                pc.list_value_length(ids).to_numpy(), MAX_SLICE_BYTES
            ):
                yield get_codec().decode(ids[row_slice])

    return encoded_df.withColumn(
        "decoded", decode_ids(coalesce("ids", array().cast("array<int>")))
    )


def encode_and_verify(docs: DataFrame, model_path: str) -> DataFrame:
    """Add `ids`, `decoded` and `round_trip` (whether `decoded` equals `text`) in one Python pass.

    The round trip fails if normalisation changes the text or the text contains `SPACE_MARKER`.
    """
    spark = docs.sparkSession
    model_bytes = Path(model_path).read_bytes()
    return_type = "struct<ids: array<int>, decoded: string, round_trip: boolean>"
    result = map_texts(
        spark,
        lambda: Codec(model_bytes).round_trip,
        return_type,
        slice_bytes=TEXT_BYTES_PER_CALL,
    )
    return with_struct_fields(docs, result)


class Lattice:
    """Viterbi search for the best segmentation of each word, given the piece scores."""

    def __init__(self, scores: Mapping[str, float], is_bpe: bool):
        self._scores = scores
        self._unknown_score = min(scores.values()) - _UNKNOWN_TOKEN_PENALTY
        # Maps every piece suffix to its score, or to None if the suffix is not itself a piece.
        self._endings = {
            piece[i:]: None for piece in scores for i in range(len(piece))
        } | scores
        self._stay_apart = (
            lru_cache(_PAIR_CACHE_SIZE)(self._merge_to) if is_bpe else None
        )

    def best_paths(self, words: Sequence[str]) -> Iterator[tuple[int, list[str]]]:
        """Yield (index, pieces) for each word, in sorted (depth-first trie) order."""
        prev_word = ""
        # One (best cumulative score, last piece) entry per trie node, starting at the root.
        path = [(0.0, "")]
        for index in sorted(range(len(words)), key=words.__getitem__):
            word, prefix_len = words[index], 0
            for char, prev_char in zip(word, prev_word):
                if char != prev_char:
                    break
                prefix_len += 1
            del path[prefix_len + 1 :]
            self._descend(path, word)
            pieces, end = [], len(word)
            while end:
                pieces.append(path[end][1])
                end -= len(pieces[-1])
            yield index, pieces[::-1]
            prev_word = word

    def _descend(self, path: list[tuple[float, str]], word: str) -> None:
        """Extend `path` in place from a prefix of `word` to the whole word."""
        suffix_scores = self._endings
        is_valid_pair = self._stay_apart
        for end in range(len(path), len(word) + 1):
            best = (-math.inf, "")
            for start in range(end - 1, -1, -1):
                piece = word[start:end]
                score = suffix_scores.get(piece)
                if score is None:
                    if start == end - 1:
                        score = self._unknown_score
                    elif piece in suffix_scores:
                        continue
                    else:
                        break
                prefix_score, prev_piece = path[start]
                if prefix_score + score >= best[0] and (
                    not is_valid_pair or is_valid_pair(prev_piece, piece)
                ):
                    best = (prefix_score + score, piece)
                    if is_valid_pair:
                        # A prefix has exactly one BPE encoding, so no other transition is valid.
                        break
            path.append(best)

    def _merge_to(self, left: str, right: str) -> bool:
        """Return whether BPE encodes `left + right` as exactly these pieces.

        BPE merges the highest-scoring pair first, taking the leftmost on ties.
        """
        symbols = list(left + right)
        while len(symbols) > 1:
            scores = [
                self._scores.get(a + b, -math.inf) for a, b in zip(symbols, symbols[1:])
            ]
            if (best_score := max(scores)) == -math.inf:
                break
            pos = scores.index(best_score)
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
        return symbols == ([left, right] if left else [right])


class Codec:
    """Encoder and decoder for a serialised unigram or BPE model.

    User-defined symbols are treated as ordinary pieces.
    """

    def __init__(self, model_bytes: bytes):
        model = self._model = SentencePieceProcessor(model_proto=model_bytes)
        self._ids, self._byte_ids, surfaces = {}, {}, []
        for piece_id in range(model.get_piece_size()):
            piece = model.id_to_piece(piece_id)
            if model.is_byte(piece_id):
                self._byte_ids[int(piece[1:-1], 16)] = piece_id
                surfaces.append(bytes.fromhex(piece[3:-1]))
            elif model.is_control(piece_id) or model.is_unknown(piece_id):
                surfaces.append(model.decode([piece_id]).encode())
            else:
                surfaces.append(piece.encode())
                if not model.is_unused(piece_id):
                    self._ids[piece] = piece_id
        if any(SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in self._ids):
            raise ValueError("the model has pieces that reach across words")
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._added_prefix = model.normalize("a").removesuffix("a")
        scores = {
            piece: model.get_score(piece_id) for piece, piece_id in self._ids.items()
        }
        # BPE merge ranks are integers, whereas unigram log probabilities are never all integers.
        self._lattice = Lattice(
            scores, is_bpe=all(map(float.is_integer, scores.values()))
        )
        self._cache = WordCache(self._encode_words)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        normalized = pa.array(
            map(self._model.normalize, texts.to_pylist()), pa.large_string()
        )
        data, offsets = unpack_bytes(normalized)
        lead_byte, middle_byte, last_byte = SPACE_MARKER.encode()
        marker_pos = np.flatnonzero(data == lead_byte)
        marker_pos = marker_pos[
            (data[marker_pos + 1] == middle_byte) & (data[marker_pos + 2] == last_byte)
        ]
        is_run_start = np.diff(marker_pos, prepend=-1) != len(SPACE_MARKER.encode())
        return self._cache.encode(data, offsets, marker_pos[is_run_start])

    def decode(self, id_lists: pa.Array) -> pa.Array:
        unk_id = self._model.unk_id()
        ids = id_lists.flatten().fill_null(unk_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, unk_id)
        data, piece_offsets = unpack_bytes(self._surfaces.take(ids))
        offsets = piece_offsets[
            sizes_to_offsets(pc.list_value_length(id_lists).to_numpy())
        ].tolist()
        normalized = (
            str(data[start:end], "utf-8", "replace")
            for start, end in zip(offsets, offsets[1:])
        )
        texts = [
            text.removeprefix(self._added_prefix).replace(SPACE_MARKER, " ")
            for text in normalized
        ]
        return pa.array(texts, pa.string())

    def round_trip(self, texts: pa.Array) -> pa.StructArray:
        ids = self.encode(texts)
        decoded = self.decode(ids)
        return to_struct_array(
            ids=ids, decoded=decoded, round_trip=pc.equal(decoded, texts)
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        encoded: list[list[int]] = [[] for _ in range(len(words))]
        unk_id = self._model.unk_id()
        for index, pieces in self._lattice.best_paths(words.to_pylist()):
            ids = encoded[index]
            for piece in pieces:
                if (piece_id := self._ids.get(piece)) is not None:
                    ids.append(piece_id)
                elif self._byte_ids:
                    ids += [self._byte_ids[byte] for byte in piece.encode()]
                elif ids[-1:] != [unk_id]:
                    ids.append(unk_id)
        return pa.array(encoded, ID_LIST_TYPE)
