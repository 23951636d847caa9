"""Tests that the context-mixing model is a valid distribution and the unigram baseline matches its formula."""

from collections import Counter
from dataclasses import replace
from math import log10
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rankshelf.llm.context_mixing import (
    Mixer,
    ContextPredictors,
    count_contexts,
    extract_events,
    pack_counters,
)
from rankshelf.llm.language_model import score_texts, train_language_model
from rankshelf.llm.queries import document_lm_scores
from rankshelf.llm.unigram import count_unigrams, score_unigrams
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    split_lowercase_words,
    prose,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(0)
    texts = [prose(rng, 200) + " red fox blue owl" * 3 for _ in range(300)]
    return train_language_model(documents(spark, texts + EDGE_CASE_TEXTS))


def build_reference_predictors(model) -> ContextPredictors:
    """Build predictors from all context counts on the driver, without partitioning into streams."""
    events = model.contexts.events.toArrow()
    keys = events["key"].to_numpy().view(np.uint64)
    counts = events["count"].to_numpy()
    return ContextPredictors(
        *[count_contexts(keys, counts, counts, is_short) for is_short in (True, False)]
    )


def bits_per_byte(spark, model, texts) -> list[float]:
    return [
        row.bits_per_byte
        for row in score_texts(documents(spark, texts), model)
        .orderBy("doc_id")
        .collect()
    ]


def test_events_encode_each_text_independently():
    texts = [*EDGE_CASE_TEXTS, "x" * 200, "The end"]
    events, offsets = extract_events(pa.array(texts, pa.string()))
    for text, start, stop in zip(texts, offsets, offsets[1:]):
        encoded = bytes((events[start:stop] & 255).astype(np.uint8))
        assert (
            encoded.decode()
            == "".join(f"{word} " for word in split_lowercase_words(text)) + "\n"
        )
        assert np.array_equal(
            events[start:stop], extract_events(pa.array([text], pa.string()))[0]
        )


def test_byte_probabilities_sum_to_one_in_each_context(model):
    predictors = build_reference_predictors(model)
    for event in extract_events(pa.array(["the kalomi qqq"]))[0]:
        costs = model.mixer.cost(
            predictors, event >> 8 << 8 | np.arange(256, dtype=np.uint64)
        )
        assert np.sum(2.0**-costs) == pytest.approx(1, abs=1e-4)


@pytest.mark.parametrize("max_sent_events", [0, 64, 1 << 21])
def test_broadcasting_costs_does_not_change_scores(spark, model, max_sent_events):
    texts = [prose(Random(seed), 300) for seed in range(5)]
    predictors = build_reference_predictors(model)
    expected = [
        model.mixer.cost(predictors, extract_events(pa.array([text]))[0]).sum(
            dtype=float
        )
        for text in texts
    ]
    scored_df = score_texts(
        documents(spark, texts), model, max_sent_events=max_sent_events
    ).orderBy("doc_id")
    assert [-row.score / log10(2) for row in scored_df.collect()] == pytest.approx(
        expected
    )


def test_splitting_skewed_suffix_across_streams_preserves_counts(spark):
    rng = Random(4)
    texts = [
        " ".join("".join(rng.choices("abcdefgh", k=4)) + "ing" for _ in range(400))
        for _ in range(3)
    ]
    split_model = train_language_model(documents(spark, texts[:2]), stream_events=100)
    assert split_model.contexts.large_stems.agg(F.max("parts")).first()[0] > 5
    expected = [
        split_model.mixer.cost(
            build_reference_predictors(split_model), extract_events(pa.array([text]))[0]
        )
        for text in texts
    ]
    assert bits_per_byte(spark, split_model, texts) == pytest.approx(
        [costs.mean(dtype=float) for costs in expected]
    )


def test_context_bit_counts_match_reference():
    def iter_bit_contexts(text):
        encoded = (
            b"\n" * 4
            + "".join(f"{word} " for word in split_lowercase_words(text)).encode()
            + b"\n"
        )
        for end in range(4, len(encoded)):
            word = encoded[4:end].rpartition(b" ")[2]
            contexts = [*[encoded[end - order : end] for order in (1, 2, 3, 4)], word]
            for shift in range(7, -1, -1):
                node, bit = divmod((256 | encoded[end]) >> shift, 2)
                yield [(*context, node) for context in enumerate(contexts)], bit

    train_text = prose(Random(5), 600)
    test_text = prose(Random(6), 100) + " qqq é"
    bit_counts = Counter(
        (context, bit)
        for contexts, bit in iter_bit_contexts(train_text)
        for context in contexts
    )
    expected = np.array(
        [
            [(bit_counts[ctx, 0], bit_counts[ctx, 1]) for ctx in contexts]
            for contexts, _ in iter_bit_contexts(test_text)
        ]
    )
    keys, counts = np.unique(
        extract_events(pa.array([train_text]))[0], return_counts=True
    )
    predictors = ContextPredictors(
        *[count_contexts(keys, counts, counts, is_short) for is_short in (True, False)]
    )
    inputs = predictors.read(extract_events(pa.array([test_text]))[0])[0]
    assert np.array_equal(
        inputs[:-1].T, predictors.log_odds[pack_counters(expected)[:, :, 0]]
    )


def test_unseen_contexts_have_zero_counts_in_large_model(spark):
    # Train on random letters and score random digits so that the two sets share no context.
    rng = Random(7)
    trained = train_language_model(
        documents(spark, ["".join(rng.choices("abcdefghijklmnop ", k=100_000))])
    )
    trained = replace(trained, mixer=Mixer.from_summaries(np.zeros(Mixer.SUMMARY_SIZE)))
    texts = ["0", "0" + "".join(rng.choices("0123456789", k=2000))]
    short_doc, long_doc = (
        score_texts(documents(spark, texts), trained).orderBy("doc_id").collect()
    )
    assert (short_doc.score - long_doc.score) / log10(2) == pytest.approx(
        8 * 2000, abs=0.01
    )


def test_shuffling_characters_or_words_increases_bits_per_byte(spark, model):
    text = prose(Random(1), 500)
    noise = "".join(Random(1).sample(text, len(text)))
    texts = [text, noise, "red fox blue owl", "fox red owl blue"]
    prose_bpb, noise_bpb, ordered_bpb, reordered_bpb = bits_per_byte(
        spark, model, texts
    )
    assert prose_bpb < 2.2 < 5 < noise_bpb and ordered_bpb < reordered_bpb / 2


def test_trained_mixer_outperforms_untrained_mixer(spark, model):
    untrained = replace(model, mixer=Mixer.from_summaries(np.zeros(Mixer.SUMMARY_SIZE)))
    texts = [prose(Random(2), 5000)]
    assert bits_per_byte(spark, model, texts) < bits_per_byte(spark, untrained, texts)


def test_score_depends_only_on_text(spark, model):
    texts = [*EDGE_CASE_TEXTS, prose(Random(3), 150_000)] * 2
    docs_df = with_conflicting_columns(
        documents(spark, texts, lang=None), "score", "packed"
    ).repartition(3)
    scores = [
        row.score
        for row in score_texts(docs_df, model)
        .select("doc_id", "score")
        .orderBy("doc_id")
        .collect()
    ]
    assert scores[: len(texts) // 2] == scores[len(texts) // 2 :]
    assert scores[0] == scores[1] == scores[2] and all(
        -np.inf < score < 0 for score in scores
    )


def test_untrained_model_scores_eight_bits_per_byte(spark):
    untrained = train_language_model(documents(spark, []))
    assert bits_per_byte(spark, untrained, ["any text"]) == pytest.approx([8])


@pytest.mark.parametrize(("n_training", "max_sent_words"), [(30, 20), (30, 0), (0, 20)])
def test_unigram_scores_match_reference_formula(spark, n_training, max_sent_words):
    texts = [
        *EDGE_CASE_TEXTS,
        *[prose(Random(seed), 80) for seed in range(40)],
        *EDGE_CASE_TEXTS,
    ]
    tokenized_docs = [[*split_lowercase_words(text), None] for text in texts]
    counts = Counter(
        token for tokens in tokenized_docs[:n_training] for token in tokens
    )
    total = counts.total()
    expected = [
        (
            doc_id,
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            sum(
                log10((counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1)))
                for token in tokens
            ),
        )
        for doc_id, tokens in enumerate(tokenized_docs)
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts), "key", "row_number", "n_known"
    )
    scored_df = score_unigrams(
        docs_df,
        count_unigrams(docs_df.where(f"doc_id < {n_training}")),
        max_sent_words=max_sent_words,
    )
    assert_same_rows(
        scored_df.select("doc_id", "n_tokens", "n_known", "train_tokens", "base_score"),
        expected,
    )


def test_context_mixing_outperforms_unigrams_on_held_out_documents(spark, large_dir):
    held_out_df = document_lm_scores(spark, large_dir).where("held_out")
    mixing_score, unigram_score, count = held_out_df.agg(
        F.sum("score"), F.sum("base_score"), F.count("*")
    ).first()
    assert unigram_score < mixing_score < 0 and count == pytest.approx(2000, rel=0.1)
