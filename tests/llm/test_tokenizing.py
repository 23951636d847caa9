"""Tests for token counting, encoding and decoding against SentencePiece, using BPE and unigram models."""

import os
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from rankshelf.llm.pieces import (
    PieceDecoder,
    PieceEncoder,
    decode_pieces,
    encode_and_verify,
    encode_pieces,
)
from rankshelf.llm.queries import document_pieces, document_token_counts
from rankshelf.llm.recipe import read_table
from rankshelf.llm.spans import SLICE_BYTES
from rankshelf.llm.token_counts import TokenCounter, count_tokens
from rankshelf.llm.vocabulary import DEFAULT_MODEL, Vocabulary
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, with_conflicting_columns

# Synthetic scores chosen so that many segmentations tie.
TIED_PIECES = {text: -len(text) for text in "▁ a b aa ab ba ▁a aba".split()} | {
    "c": -2,
    "bc": -2.5,
    "xa": -4,
}
many_examples = settings(max_examples=150, deadline=None)


def build_unigram_model(byte_fallback: bool) -> bytes:
    model = sentencepiece_model_pb2.ModelProto()
    model.trainer_spec.byte_fallback = byte_fallback
    model.normalizer_spec.name = "identity"
    piece_types = model.SentencePiece
    for text, piece_type in (
        ("<unk>", piece_types.UNKNOWN),
        ("<s>", piece_types.CONTROL),
        ("</s>", piece_types.CONTROL),
    ):
        model.pieces.add(piece=text, type=piece_type)
    for byte in range(256 * byte_fallback):
        model.pieces.add(piece=f"<0x{byte:02X}>", type=piece_types.BYTE)
    for text, score in TIED_PIECES.items():
        model.pieces.add(piece=text, score=score)
    return model.SerializeToString()


class TokenizerHarness:
    """Compare the token counter, encoder and decoder with the SentencePiece library for one model."""

    def __init__(self, model: bytes):
        vocabulary = Vocabulary(model)
        self.library = SentencePieceProcessor(model_proto=model)
        self.counter = TokenCounter(vocabulary)
        self.encoder = PieceEncoder(vocabulary)
        self.decoder = PieceDecoder(vocabulary)

    def check(self, texts: list[str]) -> None:
        expected = self.library.encode(texts)
        batch = pa.array(texts, pa.string())
        ids = self.encoder.encode_texts(batch)
        assert ids.to_pylist() == expected
        assert self.counter.count_texts(batch).to_pylist() == [
            len(pieces) for pieces in expected
        ]
        assert list(self.decoder.decode(ids)) == [
            self.library.decode(pieces) for pieces in expected
        ]


@pytest.fixture(scope="module")
def bpe_model():
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes()


@pytest.fixture(scope="module")
def bpe(bpe_model):
    return TokenizerHarness(bpe_model)


@pytest.fixture(
    scope="module", params=[False, True], ids=["unknown piece", "byte fallback"]
)
def unigram(request):
    return TokenizerHarness(build_unigram_model(request.param))


@many_examples
@given(
    texts=st.lists(
        st.text() | st.text("aehnrst =-.\n\0é▁帽", max_size=60), min_size=1, max_size=8
    )
)
def test_bpe_matches_sentencepiece_on_arbitrary_text(bpe, texts):
    bpe.check(texts)


@many_examples
@given(texts=st.lists(st.text("aaabbc xé", max_size=24), min_size=1, max_size=8))
def test_unigram_matches_sentencepiece_on_ties_and_unknown_characters(unigram, texts):
    unigram.check(texts)


def test_unigram_matches_sentencepiece_with_large_vocabulary(
    spark, bpe_model, sample_dir
):
    model = sentencepiece_model_pb2.ModelProto.FromString(bpe_model)
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    for piece in model.pieces:
        piece.score = max(piece.score, -32000) // 1000
    texts = read_table(spark, sample_dir, "documents").toArrow()["text"].to_pylist()
    TokenizerHarness(model.SerializeToString()).check(texts[:100])


@many_examples
@given(ids=st.lists(st.integers(0, 300) | st.integers(0, 31999), max_size=12))
def test_decoder_matches_sentencepiece_on_arbitrary_ids(bpe, ids):
    assert list(bpe.decoder.decode(pa.array([ids], pa.list_(pa.int32())))) == [
        bpe.library.decode(ids)
    ]


def test_handles_very_long_texts_and_words(bpe):
    bpe.check(["the cat " * 100_000, "a" * 30_001, " " * 1000])


def test_handles_edge_case_texts_and_conflicting_columns(spark, bpe):
    docs_df = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS * 2, lang=None), "ids", "n_tokens", "packed"
    )
    expected = [
        None if text is None else bpe.library.encode(text)
        for text in EDGE_CASE_TEXTS * 2
    ]
    counts = [len(ids or ()) for ids in expected]
    assert [row.n_tokens for row in count_tokens(docs_df).collect()] == counts
    verified_df = encode_and_verify(docs_df).select(
        "ids", "n_tokens", "round_trip", "packed"
    )
    assert collect_rows(verified_df) == [
        (ids, count, True, "packed") for ids, count in zip(expected, counts)
    ]
    assert [
        row.again
        for row in decode_pieces(encode_pieces(docs_df), name="again").collect()
    ] == EDGE_CASE_TEXTS * 2


def test_out_of_vocabulary_ids_decode_as_unknown(bpe):
    assert (
        list(bpe.decoder.decode(pa.array([[None], [-1], [32000]])))
        == [bpe.library.decode([0])] * 3
    )


def test_rejects_unsupported_model_type():
    model = sentencepiece_model_pb2.ModelProto.FromString(build_unigram_model(False))
    model.trainer_spec.model_type = model.trainer_spec.WORD
    with pytest.raises(ValueError, match="unigram and BPE"):
        Vocabulary(model.SerializeToString())


def test_queries_match_sentencepiece_on_sample_data(spark, bpe, sample_dir):
    docs = collect_rows(
        read_table(spark, sample_dir, "documents").select("doc_id", "text")
    )
    expected = [(doc_id, bpe.library.encode(text)) for doc_id, text in docs]
    assert_same_rows(
        document_pieces(spark, sample_dir),
        [(doc_id, ids, len(ids), True) for doc_id, ids in expected],
    )
    assert_same_rows(
        document_token_counts(spark, sample_dir),
        [(doc_id, len(ids)) for doc_id, ids in expected],
    )


def test_large_batch_is_encoded_in_size_limited_slices(bpe_model):
    texts = [None if i % 97 == 0 else f"word{i} and more, " * 60 for i in range(2000)]
    slices = list(PieceEncoder(Vocabulary(bpe_model)).encode_batches([pa.array(texts)]))
    assert (
        len(slices) > 3
        and max(text_slice.nbytes for text_slice, _ in slices) < 1.1 * SLICE_BYTES
    )
    assert [
        text for text_slice, _ in slices for text in text_slice.to_pylist()
    ] == texts
    processor = SentencePieceProcessor(model_proto=bpe_model)
    assert [row for _, ids in slices for row in ids.to_pylist()] == [
        text and processor.encode(text) for text in texts
    ]
