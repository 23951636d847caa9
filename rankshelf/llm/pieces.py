"""SentencePiece encoding using a shared-prefix Viterbi search, and the matching decoder.

The best path to a position in a word depends only on the preceding characters. The distinct words of a batch
are therefore sorted, which is a depth-first traversal of their trie, and the search keeps a single stack of
forward scores. Each word pops the stack back to its common prefix with the previous word, and only the
remaining suffix is searched.
"""

import codecs
from array import array
from collections.abc import Iterable, Iterator
from math import inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from rankshelf.llm.frames import with_struct_fields
from rankshelf.llm.spans import (
    to_binary_array,
    sizes_to_offsets,
    to_list_array,
    slices,
    sum_groups,
    get_text_buffers,
)
from rankshelf.llm.vocabulary import (
    BATCH_BYTES,
    WORD_START,
    Vocabulary,
    broadcast_model,
)

DECODE_ERROR_HANDLER = "replace_each_byte"
DECODE_BATCH_SIZE = 256


def encode_pieces(
    docs: DataFrame,
    model_path: str | None = None,
    text_col: str = "text",
    name: str = "ids",
) -> DataFrame:
    """Add a column with the token ids of each full text, without BOS or EOS tokens.

    Null text yields null, and empty text yields an empty array. Rows are encoded independently with no
    shuffle, so duplicate rows and nulls in other columns have no effect. An existing column called `name`
    is replaced, and empty input yields an empty DataFrame.
    """
    model = broadcast_model(docs.sparkSession, model_path)

    @arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = PieceEncoder(Vocabulary(model.value))
        for _, ids in encoder.encode_batches(batches):
            yield ids

    return docs.withColumn(name, encode(text_col))


def decode_pieces(
    df: DataFrame,
    model_path: str | None = None,
    ids_col: str = "ids",
    name: str = "text",
) -> DataFrame:
    """Add a column with the text decoded from each array of token ids.

    The result is the original text as normalised by the model, with the whitespace marker decoded as a
    space. A null array yields null. Control tokens are skipped, null or out-of-vocabulary ids decode as the
    unknown piece, and each invalid UTF-8 byte becomes U+FFFD.
    """
    model = broadcast_model(df.sparkSession, model_path)

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = PieceDecoder(Vocabulary(model.value))
        for id_lists in batches:
            yield pa.array(decoder.decode(id_lists), pa.string())

    return df.withColumn(name, decode(ids_col))


def encode_and_verify(
    docs: DataFrame, model_path: str | None = None, text_col: str = "text"
) -> DataFrame:
    """Add `ids` (as in `encode_pieces`), `n_tokens` and `round_trip` (whether the ids decode to the original text).

    Encoding and decoding run in the same Python worker, so the ids are transferred to the JVM only once.
    """
    model = broadcast_model(docs.sparkSession, model_path)

    @arrow_udf("ids array<int>, n_tokens long, round_trip boolean")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = Vocabulary(model.value)
        encoder = PieceEncoder(vocabulary)
        decoder = PieceDecoder(vocabulary)
        for texts, ids in encoder.encode_batches(batches):
            matches = [
                decoded == original.as_py()
                for decoded, original in zip(decoder.decode(ids), texts)
            ]
            columns = [
                ids,
                ids.value_lengths().fill_null(0).cast(pa.int64()),
                pa.array(matches, pa.bool_()),
            ]
            yield pa.StructArray.from_arrays(columns, ["ids", "n_tokens", "round_trip"])

    return with_struct_fields(docs, encode(text_col))


class PieceEncoder:
    """Shared-prefix Viterbi encoder for a single vocabulary."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        # Suffixes that are not pieces themselves map to (), so the backward scan can stop at the first missing key.
        self.endings = {
            text[start:]: ()
            for text in vocabulary.edges
            for start in range(1, len(text))
        }
        self.endings.update(
            (text, tuple(edge)) for text, edge in vocabulary.edges.items()
        )

    def encode_texts(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text."""
        return pa.concat_arrays([ids for _, ids in self.encode_batches([texts])])

    def encode_batches(
        self, batches: Iterable[pa.Array]
    ) -> Iterator[tuple[pa.Array, pa.Array]]:
        """Yield `(texts, ids)` in small slices, so neither Python nor the JVM holds the ids of a full batch."""
        for batch in batches:
            for texts in slices(batch, BATCH_BYTES):
                yield from self._encode_slices(texts)

    def _encode_slices(self, texts: pa.Array) -> Iterator[tuple[pa.Array, pa.Array]]:
        # Arrow's pool retains freed memory, even from a reused worker's earlier tasks, so Python objects cannot use it.
        pa.default_memory_pool().release_unused()
        words = self.vocabulary.marked_words(texts)
        order = pc.sort_indices(words.distinct).to_numpy()
        word_chunks = slices(words.distinct.take(order))
        pa.default_memory_pool().release_unused()
        encoded = self.encode_sorted(
            word
            for chunk in word_chunks
            for word in chunk.to_numpy(zero_copy_only=False)
        )
        encoded = encoded.take(np.argsort(order))
        token_counts = encoded.value_lengths().to_numpy()
        for chunk, word_indices in zip(slices(texts), words.lists):
            sizes = sum_groups(
                token_counts[word_indices.values.to_numpy()],
                word_indices.offsets.to_numpy(),
                np.int64,
            )
            ids = encoded.take(word_indices.values).flatten()
            yield chunk, pa.ListArray.from_arrays(
                pa.array(sizes_to_offsets(sizes), pa.int32()), ids, mask=chunk.is_null()
            )

    def encode_sorted(self, words: Iterable[str]) -> pa.Array:
        """Return the token ids on each word's Viterbi path. Prefixes shared by adjacent words are searched once."""
        vocabulary = self.vocabulary
        lookup_suffix = self.endings.get
        may_follow = vocabulary.may_follow
        collapsing_piece = vocabulary.collapsing_piece
        # Entry d of each stack describes the trie node at depth d: its forward score and its best path's last edge.
        best_scores = array("f", [0.0])
        best_edges = [(WORD_START, 0, 0.0, ())]
        all_ids = array("i")
        offsets = array("i", [0])
        prev_word = ""
        for word in words:
            prefix_len = 0
            for prev_char, char in zip(prev_word, word):
                if prev_char != char:
                    break
                prefix_len += 1
            del best_scores[prefix_len + 1 :], best_edges[prefix_len + 1 :]

            for end in range(prefix_len + 1, len(word) + 1):
                start = end - 1
                edges = [
                    lookup_suffix(word[start]) or vocabulary.unknown_edge(word[start])
                ]
                while (
                    start
                    and (edge := lookup_suffix(word[(start := start - 1) : end]))
                    is not None
                ):
                    if edge:
                        edges.append(edge)
                best_scores.append(-inf)
                best_edges.append(None)
                for edge in reversed(edges):
                    piece, length, score, _ = edge
                    score += best_scores[end - length]
                    if score > best_scores[end] and may_follow(
                        best_edges[end - length][0], piece
                    ):
                        best_scores[end], best_edges[end] = score, edge

            end, reversed_ids = len(word), []
            while end:
                piece, length, _, ids = best_edges[end]
                end -= length
                if not collapsing_piece == piece == best_edges[end][0]:
                    reversed_ids += ids[::-1]
            all_ids.fromlist(reversed_ids[::-1])
            offsets.append(len(all_ids))
            prev_word = word
        return to_list_array(
            np.frombuffer(all_ids, np.int32), np.frombuffer(offsets, np.int32)
        )


class PieceDecoder:
    """Decoder that converts token ids to text with a vectorised byte lookup."""

    def __init__(self, vocabulary: Vocabulary):
        model = vocabulary.model
        piece_types = vocabulary.kinds
        surfaces = [text.encode() for text in vocabulary.texts]
        surfaces[vocabulary.unknown] = model.trainer_spec.unk_surface.encode()
        for byte, token_id in vocabulary.byte_ids.items():
            surfaces[token_id] = bytes([byte])
        self.is_control = np.array(
            [piece.type == piece_types.CONTROL for piece in model.pieces]
        )
        surfaces = [
            b"" if is_control else surface
            for is_control, surface in zip(self.is_control, surfaces)
        ]
        # The second half of the lookup table is for a text's first piece, and omits the space prepended by encoding.
        strip_space = (
            model.normalizer_spec.add_dummy_prefix
            or model.normalizer_spec.remove_extra_whitespaces
        )
        stripped = [
            surface[strip_space and text.startswith(" ") :]
            for surface, text in zip(surfaces, vocabulary.texts)
        ]
        self.surfaces = pa.array(surfaces + stripped, pa.large_binary())
        self.unknown = vocabulary.unknown
        codecs.register_error(
            DECODE_ERROR_HANDLER, lambda error: ("�", error.start + 1)
        )

    def decode(self, id_lists: pa.Array) -> Iterator[str | None]:
        """Yield the decoded text for each list of token ids."""
        for start in range(0, len(id_lists), DECODE_BATCH_SIZE):
            batch = id_lists.slice(start, DECODE_BATCH_SIZE)
            for is_valid, raw in zip(batch.is_valid().to_pylist(), self._spell(batch)):
                yield raw.decode(errors=DECODE_ERROR_HANDLER) if is_valid else None

    def _spell(self, id_lists: pa.Array) -> list[bytes]:
        vocab_size = len(self.is_control)
        ids = id_lists.flatten().fill_null(self.unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < vocab_size), ids, self.unknown)
        non_control = np.flatnonzero(~self.is_control[ids])
        ids = ids[non_control]
        bounds = np.searchsorted(
            non_control,
            sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy()),
        )
        ids[bounds[:-1][bounds[:-1] < bounds[1:]]] += vocab_size
        data, offsets = get_text_buffers(self.surfaces.take(ids))
        return to_binary_array(data, offsets[bounds]).to_pylist()
