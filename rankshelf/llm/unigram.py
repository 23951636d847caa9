"""Unigram baseline for language model scoring: each token is scored independently by its smoothed frequency.

The vocabulary grows with the corpus, so it is kept in a DataFrame. Frequent words, which make up most of any text
and would be hot keys in a join, are broadcast. Only the remaining words are joined.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import log10

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    size,
    struct,
    zeroifnull,
)

from rankshelf.llm.counting import count_keys
from rankshelf.llm.frames import unique_column_name
from rankshelf.llm.spans import (
    find_runs,
    hash_runs,
    to_list_array,
    map_slices,
    sum_groups,
)
from rankshelf.sources.scratch import materialize

SMOOTHING = 0.5


@dataclass(frozen=True)
class UnigramModel:
    """The `count` per word hash `key`, and the number of texts, each of which contributes one EOS token."""

    counts: DataFrame
    n_texts: int


def count_unigrams(docs: DataFrame, text_col: str = "text") -> UnigramModel:
    """Count the words across all full texts after ASCII lowercasing. Null text is treated as empty."""
    counts = count_keys(
        docs, text_col, lambda texts: hash_runs(find_runs(pc.ascii_lower(texts)))
    )
    return UnigramModel(materialize(counts), docs.count())


def score_unigrams(
    docs: DataFrame,
    model: UnigramModel,
    text_col: str = "text",
    max_sent_words: int = 1 << 20,
) -> DataFrame:
    """Replace the text column with `n_tokens`, `n_known`, `train_tokens` and `base_score`.

    A text's tokens are its words plus one EOS token. `base_score` sums log10((c + 0.5) / (N + 0.5 * (V + 1))) over
    them, where c is the token's count, N the number of training tokens and V the vocabulary size. A null text has
    only the EOS token. Each row is scored separately and needs no ID. Existing columns with the output names are
    replaced, and empty input gives empty output. `max_sent_words` limits the number of broadcast words and does
    not affect the result.
    """
    n_tokens = model.n_texts
    vocab_size = min(model.n_texts, 1)
    min_broadcast_count = 1 << 62
    buckets = model.counts.groupBy(floor(4 * log2("count"))).agg(
        F.min("count"), F.count("*"), F.sum("count")
    )
    for _, min_count, bucket_words, bucket_tokens in sorted(
        buckets.collect(), reverse=True
    ):
        n_tokens = n_tokens + bucket_tokens
        vocab_size = vocab_size + bucket_words
        min_broadcast_count = (
            min_count if vocab_size <= max_sent_words else min_broadcast_count
        )
    frequent = model.counts.where(col("count") >= min_broadcast_count).toArrow()
    counts_bc = docs.sparkSession.sparkContext.broadcast(
        (frequent["key"].to_numpy(), frequent["count"].to_numpy())
    )

    @arrow_udf("n_words long, gain double, rare array<long>")
    def lookup_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = pd.Index(counts_bc.value[0])
        log_ratios = np.append(_log_likelihood_ratio(counts_bc.value[1]), 0.0)

        def look_up_slice(texts: pa.Array) -> pa.Array:
            words = find_runs(pc.ascii_lower(texts))
            keys = hash_runs(words).view(np.int64)
            positions = index.get_indexer(keys)
            rare_indices = np.flatnonzero(positions < 0)
            columns = {
                "n_words": np.diff(words.bounds),
                "gain": sum_groups(log_ratios[positions], words.bounds, np.float64),
                "rare": to_list_array(
                    keys[rare_indices], np.searchsorted(rare_indices, words.bounds)
                ),
            }
            return pa.StructArray.from_arrays(list(columns.values()), list(columns))

        for batch in batches:
            yield map_slices(look_up_slice, batch)

    id_col, lookup_col, rare_col = (
        unique_column_name(docs, prefix)
        for prefix in ("row_number", "own_words", "joined_words")
    )
    df = materialize(
        docs.withColumn(lookup_col, lookup_udf(text_col))
        .drop(text_col)
        .withColumn(id_col, monotonically_increasing_id())
    )
    rare_words = df.select(id_col, explode(f"{lookup_col}.rare").alias("key"))
    rare_stats = struct(
        F.count("*").alias("n_words"),
        F.sum(F.log10(1 + col("count") / SMOOTHING)).alias("gain"),
    )
    rare_stats = (
        rare_words.join(model.counts.where(col("count") < min_broadcast_count), "key")
        .groupBy(id_col)
        .agg(rare_stats.alias(rare_col))
    )

    length = col(f"{lookup_col}.n_words") + 1
    n_unknown = (
        size(f"{lookup_col}.rare")
        - zeroifnull(f"{rare_col}.n_words")
        + int(model.n_texts == 0)
    )
    log_ratio = (
        col(f"{lookup_col}.gain")
        + zeroifnull(f"{rare_col}.gain")
        + float(_log_likelihood_ratio(model.n_texts))
    )
    metrics = {
        "n_tokens": length,
        "n_known": length - n_unknown,
        "train_tokens": lit(n_tokens).cast("long"),
        "base_score": log_ratio
        + length * log10(SMOOTHING / (n_tokens + SMOOTHING * (vocab_size + 1))),
    }
    return (
        df.join(rare_stats, id_col, "left")
        .withColumns(metrics)
        .drop(id_col, lookup_col, rare_col)
    )


def _log_likelihood_ratio(count: np.ndarray | int) -> np.ndarray:
    """Return the log10 likelihood ratio of a token with this count to an out-of-vocabulary token."""
    return np.log10(1 + count / SMOOTHING)
