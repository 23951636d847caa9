"""Token counting without materializing tokens, using a Viterbi search that tracks a count instead of a path.

An Aho-Corasick automaton finds every piece in a word, ordered by end position and then longest first. The
tokenizer tries pieces in the same order, so replacing a path only with a strictly better one reproduces its
tie-breaking. No backpointers or token IDs are stored.
"""

import heapq
from array import array
from collections.abc import Iterable, Iterator
from math import inf
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from rankshelf.llm.spans import map_slices, slices, sum_groups
from rankshelf.llm.vocabulary import (
    BATCH_BYTES,
    WORD_START,
    LatticeEdge,
    Vocabulary,
    broadcast_model,
)


def count_tokens(
    docs: DataFrame,
    model_path: str | None = None,
    text_col: str = "text",
    output_col: str = "n_tokens",
) -> DataFrame:
    """Add the SentencePiece token count of each full text, excluding BOS and EOS tokens.

    A null or empty text has 0 tokens. Rows are processed independently without a shuffle, so duplicate rows and
    nulls in other columns have no effect. An existing `output_col` is replaced, and empty input gives empty output.
    """
    model = broadcast_model(docs.sparkSession, model_path)

    @arrow_udf("long")
    def token_count_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = TokenCounter(Vocabulary(model.value))
        for texts in batches:
            yield map_slices(counter.count_texts, texts, BATCH_BYTES)

    return docs.withColumn(output_col, token_count_udf(text_col))


class TokenCounter:
    """Count-only Viterbi search over a vocabulary."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.automaton = ahocorasick.Automaton()
        for text, edge in vocabulary.edges.items():
            self.automaton.add_word(text, tuple(edge))
        self.automaton.make_automaton()

    def count_texts(self, texts: pa.Array) -> pa.Array:
        """Return the token count of each text, searching each distinct word only once."""
        words = self.vocabulary.marked_words(texts)
        distinct_words = (
            word
            for chunk in slices(words.distinct)
            for word in chunk.to_numpy(zero_copy_only=False)
        )
        counts = np.fromiter(
            self.count_words(distinct_words), np.int32, len(words.distinct)
        )
        sums = [
            sum_groups(
                counts[chunk.values.to_numpy()], chunk.offsets.to_numpy(), np.int64
            )
            for chunk in words.lists
        ]
        return pa.array(np.concatenate(sums))

    def count_words(self, words: Iterable[str]) -> Iterator[int]:
        """Yield the number of tokens on the best path through each word."""
        may_follow = self.vocabulary.may_follow
        collapsing_piece = self.vocabulary.collapsing_piece
        is_known = self.vocabulary.alphabet.issuperset
        find_pieces = self.automaton.iter
        initial_score = array("f", [-inf])
        for word in words:
            # Entry i describes the best path ending at character i; entry -1 is the empty path.
            size = len(word) + 1
            best_score = initial_score * size
            count = [0] * size
            last_piece = [WORD_START] * size
            best_score[-1] = 0.0
            for end, (piece, length, score, ids) in (
                find_pieces(word) if is_known(word) else self._with_unknown(word)
            ):
                prev = end - length
                score += best_score[prev]
                if score > best_score[end] and may_follow(last_piece[prev], piece):
                    best_score[end], last_piece[end] = score, piece
                    count[end] = count[prev] + (
                        0 if collapsing_piece == piece == last_piece[prev] else len(ids)
                    )
            yield count[size - 2]

    def _with_unknown(self, word: str) -> Iterator[tuple[int, LatticeEdge]]:
        alphabet = self.vocabulary.alphabet
        make_unknown_edge = self.vocabulary.unknown_edge
        unknown_edges = (
            (end, make_unknown_edge(char))
            for end, char in enumerate(word)
            if char not in alphabet
        )
        return heapq.merge(self.automaton.iter(word), unknown_edges, key=itemgetter(0))
