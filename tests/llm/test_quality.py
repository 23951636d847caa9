"""Tests for base quality metrics and for quality filtering on synthetic and labelled documents."""

import math
from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import expr, lit

from rankshelf.llm.quality import (
    BASE_METRICS,
    drop_low_quality,
    jensen_shannon_distance,
    evaluate_quality,
)
from rankshelf.llm.queries import document_quality
from rankshelf.llm.recipe import read_table
from rankshelf.session import create_local_df
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
    split_words,
)


def reference_quality_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            start + i
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for i in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 100 * n_repeated > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_base_metrics_match_reference_implementation(spark):
    rng = Random(0)
    parts = [
        "a",
        "b",
        "A",
        "ab",
        "é#",
        "<😀>",
        "a,b",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
        "\xa0",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *["".join(rng.choices(parts, k=rng.randrange(400))) for _ in range(150)],
    ]
    texts += [prose(rng, 49), prose(rng, 50), "x y z " * 50_000, prose(rng, 50_000)]
    expected = [
        (doc_id, *reference_quality_metrics(text)) for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(
        evaluate_quality(documents(spark, texts)).select("doc_id", *BASE_METRICS),
        expected,
    )


def test_jensen_shannon_distance_ranges_from_zero_to_one(spark):
    pairs = [
        ([0.5, 0.5, 0.0], [0.5, 0.5, 0.0]),
        ([1.0, 0.0], [0.0, 1.0]),
        ([1.0, 0.0], [0.5, 0.5]),
    ]
    distances = (
        spark.range(1)
        .select(*[jensen_shannon_distance(lit(p), lit(q)) for p, q in pairs])
        .first()
    )
    assert list(distances) == pytest.approx(
        [0, 1, math.sqrt(1.5 - 0.75 * math.log2(3))]
    )


def test_drops_only_low_quality_documents_and_preserves_columns(spark):
    rng = Random(1)
    clean = [
        (prose(rng, rng.randint(50, 600), lang), lang)
        for lang in ("en", "de")
        for _ in range(60)
    ]
    # Null and rare languages have no baseline to compare against, so their documents pass.
    clean += [(prose(rng, 300), None), (prose(rng, 300).upper(), "rare"), clean[0]]
    # Synthetic low-quality text: all caps, symbols, the wrong language, a keyword list and a table of numbers.
    junk = [
        prose(rng, 300).upper(),
        prose(rng, 300).replace(" ", "$$$ "),
        prose(rng, 900, "de"),
    ]
    junk += [
        " | ".join(word for word in prose(rng, 300).split() if len(word) > 5),
        " ".join(map(str, range(200))),
    ]
    rows = [
        (None, text, lang, "web")
        for text, lang in [*clean, *[(text, "en") for text in junk + EDGE_CASE_TEXTS]]
    ]
    docs_df = with_conflicting_columns(
        create_local_df(spark, rows, DOCUMENTS_SCHEMA),
        "kept",
        "content",
        "key",
        "words",
    )
    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(filtered_df.select("text", "lang"), clean)


def test_quality_filter_matches_sample_labels(spark, sample_dir):
    quality_df = document_quality(spark, sample_dir).join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    assert quality_df.where("base_failed and kept").isEmpty()
    pass_rates = dict(
        quality_df.where("not base_failed")
        .groupBy("quality")
        .agg(expr("avg(int(kept))"))
        .collect()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.1
