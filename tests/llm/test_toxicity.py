"""Tests for the toxicity classifier chain on held-out documents. Synthetic marker words stand in for abusive terms."""

from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import expr

from rankshelf.llm.recipe import read_table, train_toxicity_chain
from rankshelf.llm.toxicity import (
    SparseEntries,
    TrainingConfig,
    drop_toxic,
    fit_chain,
    score_toxicity,
    train_chain,
)
from rankshelf.session import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)

MARKERS = {"insult": ["zorkface", "Blarg", "«grumph»"], "threat": ["smite", "thwack"]}
CATEGORIES = (*MARKERS, "toxic")
LABELS_SCHEMA = "doc_id long, insult int, threat int, toxic int"


@pytest.fixture(scope="module")
def corpus():
    rng, texts, labels = Random(0), [], []
    for doc_id in range(900):
        words = prose(rng, rng.randint(20, 200)).split()
        flags = [int(rng.random() < 0.15) for _ in MARKERS]
        for flag, markers in zip(flags, MARKERS.values()):
            for marker in rng.choices(markers, k=3 * flag):
                words.insert(rng.randrange(len(words)), marker)
        texts.append(" ".join(words))
        labels.append((doc_id, *flags, max(flags)))
    return texts, labels


@pytest.fixture(scope="module")
def chain(spark, corpus):
    texts, labels = corpus
    edge_cases = [(None, 1, 1, 1), (5000, 1, 1, 1), labels[0], (600, None, None, None)]
    return train_chain(
        documents(spark, texts),
        create_local_df(spark, labels[:600] + edge_cases, LABELS_SCHEMA),
        CATEGORIES,
    )


def test_predicts_all_categories_on_held_out_documents(spark, corpus, chain):
    texts, labels = corpus
    rows = (
        score_toxicity(documents(spark, texts), chain).where("doc_id > 600").collect()
    )
    assert [
        tuple(int(row[f"p_{name}"] >= 0.5) for name in CATEGORIES) for row in rows
    ] == [r[1:] for r in labels[601:]]


def test_each_classifier_depends_only_on_earlier_categories(chain):
    category_weights = chain.weights[:, len(chain.features) : -1]
    assert not np.triu(category_weights).any()
    assert (category_weights[2, :2] > 0).all()


def test_later_classifier_does_not_rely_on_overfitted_predictions():
    # Every row has a unique feature, so the first classifier fits its training rows perfectly but cannot generalize.
    row_ids = np.arange(200)
    labels = np.repeat(np.random.RandomState(0).randint(2, size=(200, 1)), 2, axis=1)
    feature_mask = np.zeros((2, 5, 200), bool)
    feature_mask[0] = True
    weights = fit_chain(
        SparseEntries(row_ids, row_ids, np.ones(200)), labels, row_ids % 4, feature_mask
    )
    assert ((weights[0, :200] + weights[0, -1] > 0) == labels[:, 0]).all()
    assert weights[1, 200] < 1


def test_keeps_edge_case_texts_and_detects_toxicity_at_end_of_long_text(spark, chain):
    long_text = prose(Random(1), 100_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        "SMITE, thwack... smite!",
        long_text + " smite thwack" * 100,
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts, lang=None), "p_toxic", "probabilities"
    )
    filtered_df = drop_toxic(docs_df, chain, ["toxic"])
    assert filtered_df.columns == docs_df.columns
    assert [row.doc_id for row in filtered_df.select("doc_id").collect()] == list(
        range(len(EDGE_CASE_TEXTS) + 1)
    )


@pytest.mark.parametrize(
    "labels", [[], [(0, 0, 0, 0), (1, None, 0, 0)]], ids=["no labels", "no positives"]
)
def test_drops_nothing_when_trained_without_positive_examples(spark, labels):
    docs_df = documents(spark, EDGE_CASE_TEXTS)
    chain = train_chain(
        docs_df,
        create_local_df(spark, labels, LABELS_SCHEMA),
        CATEGORIES,
        TrainingConfig(max_rows=10),
    )
    assert drop_toxic(docs_df, chain, CATEGORIES, threshold=0.01).count() == len(
        EDGE_CASE_TEXTS
    )


def test_held_out_accuracy_on_labelled_corpus(spark, large_dir):
    docs_df, labels_df = (
        read_table(spark, large_dir, name) for name in ("documents", "labels")
    )
    chain = train_toxicity_chain(docs_df, labels_df.where("doc_id % 3 != 0"))
    scored_df = score_toxicity(
        docs_df.join(labels_df.where("doc_id % 3 = 0"), "doc_id"), chain
    )
    positive_rates = dict(
        scored_df.groupBy("toxic").agg(expr("avg(int(p_toxic >= 0.5))")).collect()
    )
    assert positive_rates[1] > 0.9 and positive_rates[0] < 0.01
