"""Lattice representation of a SentencePiece model: its pieces, their scores and the allowed transitions.

For a unigram model, the encoding is the highest-scoring path. As in SentencePiece, scores are summed as
32-bit floats and ties are broken in favour of the longer last piece.

A BPE model has merge ranks instead of scores, so its encoding is not the highest-scoring path. However, a
segmentation is the BPE encoding if and only if every pair of adjacent pieces, encoded in isolation, yields
the same two pieces. The same search, restricted to those transitions, therefore finds the unique BPE path.
"""

import os
from collections.abc import Callable
from functools import lru_cache
from math import inf
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import SparkSession
from sentencepiece import sentencepiece_model_pb2

from rankshelf.llm.spans import (
    to_binary_array,
    sizes_to_offsets,
    to_list_array,
    slices,
    get_text_buffers,
)

DEFAULT_MODEL = "piece_bpe_32k.model"
# SentencePiece's whitespace marker. It is converted back to a space here, which takes a single byte.
SPACE_MARKER = "▁"
UNKNOWN_PENALTY = 10.0
WORD_START = -1
PAIR_CACHE_SIZE = 1 << 18
# Each distinct word is searched only once per batch of this size.
BATCH_BYTES = 1 << 26


class LatticeEdge(NamedTuple):
    """A lattice edge: a piece that spans `length` characters and is encoded as `ids`."""

    piece: int
    length: int
    score: float
    ids: tuple[int, ...]


class IndexedWords(NamedTuple):
    """Dictionary-encoded texts: the `distinct` words and, for each slice of texts, `lists` of indices into them."""

    distinct: pa.Array
    lists: list[pa.ListArray]


def broadcast_model(spark: SparkSession, path: str | None) -> Broadcast:
    """Validate and broadcast a model file. Defaults to `DEFAULT_MODEL` in `TOKENIZER_DIR`."""
    with open(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL), "rb"
    ) as file:
        model_bytes = file.read()
    Vocabulary(model_bytes)
    return spark.sparkContext.broadcast(model_bytes)


class Vocabulary:
    """The pieces of a serialized unigram or BPE model. The SentencePiece processor is only used to normalize text."""

    def __init__(self, model_bytes: bytes):
        model = sentencepiece_model_pb2.ModelProto.FromString(model_bytes)
        trainer = model.trainer_spec
        self.kinds = model.SentencePiece
        self.model = model
        self.normalise = sentencepiece.SentencePieceProcessor(
            model_proto=model_bytes
        ).normalize
        self.texts = [piece.piece.replace(SPACE_MARKER, " ") for piece in model.pieces]
        self.unknown = trainer.unk_id
        self.byte_ids = {
            int(self.texts[piece_id][3:5], 16): piece_id
            for piece_id in self._numbers(self.kinds.BYTE)
        }
        self.scores = {
            self.texts[piece_id]: model.pieces[piece_id].score
            for piece_id in self._numbers(self.kinds.NORMAL)
        }
        if trainer.model_type not in (trainer.UNIGRAM, trainer.BPE) or self._numbers(
            self.kinds.USER_DEFINED
        ):
            raise ValueError(
                "only unigram and BPE models without user-defined pieces are supported"
            )

        self.merges = trainer.model_type == trainer.BPE
        self.edges = {
            (text := self.texts[piece_id]): LatticeEdge(
                piece_id,
                len(text),
                0.0 if self.merges else self.scores[text],
                (piece_id,),
            )
            for piece_id in self._numbers(self.kinds.NORMAL)
        }
        self.alphabet = frozenset(text for text in self.edges if len(text) == 1)
        self._unknown_score = (
            0.0
            if self.merges
            else float(np.float32(min(self.scores.values()) - UNKNOWN_PENALTY))
        )
        self.may_follow: Callable[[int, int], bool] = lru_cache(PAIR_CACHE_SIZE)(
            self._may_follow
        )
        self._cuts_between = self._cut_table()

    def unknown_edge(self, char: str) -> LatticeEdge:
        """The step over a character that is no piece: its bytes if the model has them, else the unknown piece."""
        ids = (
            tuple(self.byte_ids[byte] for byte in char.encode())
            if self.byte_ids
            else (self.unknown,)
        )
        return LatticeEdge(self.unknown, 1, self._unknown_score, ids)

    @property
    def collapsing_piece(self) -> int | None:
        """The piece whose consecutive repeats become one token: the unknown piece, or None with byte fallback."""
        return None if self.byte_ids else self.unknown

    def marked_words(self, texts: pa.Array) -> IndexedWords:
        """Normalize the texts and split them at boundaries no piece spans: before spaces and at most punctuation."""
        words, offsets = map(list, zip(*map(self._cut, slices(texts))))
        encoded = (
            pa.chunked_array([chunk.dictionary for chunk in words])
            .dictionary_encode()
            .combine_chunks()
        )
        starts = sizes_to_offsets([len(chunk.dictionary) for chunk in words])
        # Release each slice as soon as it is reindexed.
        lists = [
            to_list_array(encoded.indices[start:].take(words.pop(0).indices), bounds)
            for start, bounds in zip(starts, offsets)
        ]
        return IndexedWords(encoded.dictionary, lists)

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split a slice of texts, returning the dictionary-encoded words and each text's offsets into them."""
        normalized = [
            self.normalise(text or "").replace(SPACE_MARKER, " ")
            for text in texts.to_pylist()
        ]
        data, offsets = get_text_buffers(pa.array(normalized, pa.string()))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._cuts_between.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return to_binary_array(data, boundaries).cast(
            pa.string()
        ).dictionary_encode(), np.searchsorted(boundaries, offsets)

    def _cut_table(self) -> np.ndarray:
        """Build a lookup table of the byte pairs that every path splits and that no run of unknown pieces spans."""
        is_boundary = np.zeros((256, 256), bool)
        leading_bytes = [byte for byte in range(256) if byte >> 6 != 0b10]
        is_boundary[
            :,
            (
                leading_bytes
                if self.byte_ids
                else [ord(text) for text in self.alphabet if text.isascii()]
            ),
        ] = True
        data, offsets = get_text_buffers(pa.array(list(self.edges)))
        interior_offsets = np.setdiff1d(np.arange(len(data)), offsets)
        is_boundary[data[interior_offsets - 1], data[interior_offsets]] = False
        return is_boundary

    def _numbers(self, piece_type: int) -> list[int]:
        return [
            piece_id
            for piece_id, piece in enumerate(self.model.pieces)
            if piece.type == piece_type
        ]

    def _may_follow(self, prev: int, piece: int) -> bool:
        if not self.merges or piece == self.unknown:
            return True
        pair = (
            [self.texts[piece]]
            if prev in (WORD_START, self.unknown)
            else [self.texts[prev], self.texts[piece]]
        )
        return self._merged("".join(pair)) == pair

    def _merged(self, text: str) -> list[str]:
        """Apply BPE by repeatedly merging the best-ranked pair, leftmost on ties. Only run on up to two pieces."""
        symbols = list(text)
        while len(symbols) > 1:
            ranks = [
                self.scores.get(left + right, -inf)
                for left, right in zip(symbols, symbols[1:])
            ]
            best_rank = max(ranks)
            if best_rank == -inf:
                break
            index = ranks.index(best_rank)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        return symbols
