"""Score texts with a context-mixing language model trained on the corpus.

Training reads each text once and aggregates event counts across the cluster. These counts grow with the corpus,
so they stay in a DataFrame, hash-partitioned into *streams* of bounded size. All long contexts of an event end in
the same three bytes, its *stem*, so partitioning by stem co-locates their counts. Only the short contexts, which
are bounded by the alphabet size, are broadcast. An online mixer is trained in one pass over each stream, and the
mixers are then merged.

Scoring broadcasts the costs of frequent events, which would be hot keys in a join, to the tasks that read the
texts. All other events are shuffled to their streams, where their costs are computed from the same counts.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, log10

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    count,
    explode,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    shiftright,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from rankshelf.llm.context_mixing import (
    DEPTH_SHIFT,
    SHORT_CONTEXT_BYTES,
    UNITS_PER_BIT,
    WINDOW_SIZE,
    BitCostAccumulator,
    ContextCounters,
    Mixer,
    OnlineMixer,
    ContextPredictors,
    count_contexts,
    extract_events,
)
from rankshelf.llm.counting import count_keys
from rankshelf.llm.frames import (
    broadcast_if_small,
    unique_column_name,
    with_struct_fields,
)
from rankshelf.llm.spans import map_slices
from rankshelf.operators.groups import aggregate_for_skew_join
from rankshelf.sources.scratch import materialize

EVENTS_PER_STREAM = 250_000
MAX_BROADCAST_EVENTS = 1 << 21
WINDOW_MASK = (1 << DEPTH_SHIFT) - 1
SHORT_MASK = (256 << 8 * SHORT_CONTEXT_BYTES) - 1
STEM_MASK = SHORT_MASK << 8


@dataclass(frozen=True)
class ContextCounts:
    """Holds the `count` per event `key`, the number of `parts` per oversized stem, and the short-context counters."""

    events: DataFrame
    large_stems: DataFrame
    n_streams: int
    short: Broadcast

    def dealt(self, df: DataFrame) -> DataFrame:
        """Add the `stream` that holds the long contexts of each row's `key`. Oversized stems are salted by word."""
        salt = pmod(xxhash64(shiftright("key", DEPTH_SHIFT)), "parts")
        joined = df.join(self.large_stems, _stem_key() == col("stem"), "left")
        return joined.select(*df.columns, "parts", self._stream(salt))

    def streams(self) -> DataFrame:
        """Return events by `stream`. Window counts, summed over all words, are replicated to a salted stem's parts."""
        events = self.dealt(self.events)
        windows = events.where("parts > 1").groupBy(
            col("key").bitwiseAND(WINDOW_MASK).alias("key"), "parts"
        )
        windows = windows.agg(F.sum("count").alias("window_count"))
        windows = windows.selectExpr(
            "*", "0L AS count", "explode(sequence(0, parts - 1)) AS part"
        )
        windows = windows.select(
            "key", "count", "window_count", self._stream(col("part"))
        )
        return events.selectExpr(
            "key", "count", "if(parts > 1, 0, count) AS window_count", "stream"
        ).union(windows)

    def _stream(self, salt: Column) -> Column:
        return pmod(xxhash64(_stem_key(), salt), self.n_streams).alias("stream")


@dataclass(frozen=True)
class LanguageModel:
    """A trained model, consisting of the context counts and the mixer."""

    contexts: ContextCounts
    mixer: Mixer


def train_language_model(
    docs: DataFrame, text_col: str = "text", stream_events: int = EVENTS_PER_STREAM
) -> LanguageModel:
    """Train on the full text of all documents. A task holds about `stream_events` distinct event counts at a time.

    Null text is treated as empty, and duplicates count each time. With no training data, every byte costs eight bits.
    """
    events = materialize(
        count_keys(docs, text_col, lambda texts: extract_events(texts)[0])
    )
    short_counters = docs.sparkSession.sparkContext.broadcast(
        _count_short_contexts(events)
    )
    stems = events.groupBy(_stem_key().alias("stem")).agg(
        F.ceil(count("*") / stream_events).alias("parts")
    )
    large_stems = broadcast_if_small(materialize(stems.where("parts > 1")))
    contexts = ContextCounts(
        events,
        large_stems,
        max(ceil(events.count() / stream_events), 1),
        short_counters,
    )

    def train_mixer(stream: pa.Table) -> pa.Table:
        mixer = OnlineMixer(build_stream_predictors(short_counters.value, stream))
        counts = stream["count"].to_numpy()
        if counts.any():
            mixer.learn(_get_event_keys(stream)[counts > 0], counts[counts > 0])
        return pa.table(
            {"place": np.arange(Mixer.SUMMARY_SIZE), "value": mixer.summary()}
        )

    summaries = (
        contexts.streams()
        .groupBy("stream")
        .applyInArrow(train_mixer, "place long, value double")
    )
    sums = summaries.groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    merged_summary = np.zeros(Mixer.SUMMARY_SIZE)
    merged_summary[sums["place"].to_numpy()] = sums["value"].to_numpy()
    return LanguageModel(contexts, Mixer.from_summaries(merged_summary))


def score_texts(
    docs: DataFrame,
    model: LanguageModel,
    text_col: str = "text",
    max_sent_events: int = MAX_BROADCAST_EVENTS,
) -> DataFrame:
    """Add `score`, the log10 probability of the full text, and `bits_per_byte`.

    The scored bytes are the text's words with A-Z lowercased, one separator after each word, and an end-of-text
    marker. Null or empty text consists of that marker alone. Identical texts get identical scores regardless of
    other columns. Existing output columns are replaced, and empty input yields empty output. `max_sent_events`
    limits how many event costs are broadcast and does not affect the result.
    """
    fingerprint_col, metrics_col = (
        unique_column_name(docs, name) for name in ("fingerprint", "figures")
    )
    scores = score_distinct_texts(docs, model, text_col, max_sent_events)
    scores = scores.select(
        col("fingerprint").alias(fingerprint_col),
        struct("score", "bits_per_byte").alias(metrics_col),
    )
    joined = docs.withColumn(fingerprint_col, fingerprint(text_col)).join(
        scores, fingerprint_col, "left"
    )
    return with_struct_fields(joined, col(metrics_col)).drop(
        fingerprint_col, metrics_col
    )


def score_distinct_texts(
    docs: DataFrame,
    model: LanguageModel,
    text_col: str = "text",
    max_sent_events: int = MAX_BROADCAST_EVENTS,
) -> DataFrame:
    """Return `score` and `bits_per_byte` per distinct text `fingerprint`, so rows can be joined without their text."""
    frequent_events = _filter_frequent_events(model.contexts.events, max_sent_events)
    frequent_costs = _compute_partial_costs(
        frequent_events.selectExpr("key AS row", "key"), model
    ).toArrow()
    broadcast_costs = docs.sparkSession.sparkContext.broadcast(
        (frequent_costs["row"].to_numpy(), frequent_costs["cost"].to_numpy())
    )

    @arrow_udf("size long, cost long, rare array<long>")
    def text_cost_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        accumulator = BitCostAccumulator(*broadcast_costs.value)
        for batch in batches:
            yield map_slices(accumulator.measure, batch)

    doc_costs = docs.select(
        fingerprint(text_col).alias("fingerprint"), text_cost_udf(text_col).alias("own")
    )
    doc_costs = materialize(
        doc_costs.select(
            "fingerprint", "own.*", monotonically_increasing_id().alias("row")
        )
    )
    rare_costs = _compute_partial_costs(
        doc_costs.select("row", explode("rare").alias("key")), model
    )
    doc_costs = doc_costs.join(
        rare_costs.groupBy("row").agg(F.sum("cost").alias("rare_cost")), "row", "left"
    )
    bits = F.max(col("cost") + zeroifnull("rare_cost")) / UNITS_PER_BIT
    metrics = (-bits * log10(2)).alias("score"), (bits / F.max("size")).alias(
        "bits_per_byte"
    )
    return aggregate_for_skew_join(doc_costs, ["fingerprint"], *metrics)


def fingerprint(text_col: str) -> Column:
    """Return a 128-bit hash of the text, used as the join key for its scores."""
    return array(*[xxhash64(lit(seed), text_col) for seed in range(2)])


def build_stream_predictors(
    short_counters: ContextCounters, stream: pa.Table
) -> ContextPredictors:
    """Build the predictors for events assigned to this stream."""
    counts = stream["count"].to_numpy(), stream["window_count"].to_numpy()
    return ContextPredictors(
        short_counters, count_contexts(_get_event_keys(stream), *counts, short=False)
    )


def _stem_key() -> Column:
    return col("key").bitwiseAND(STEM_MASK)


def _get_event_keys(events: pa.Table | pa.RecordBatch) -> np.ndarray:
    return events["key"].to_numpy().view(np.uint64)


def _count_short_contexts(events: DataFrame) -> ContextCounters:
    """Aggregate event counts by the key bits that the short contexts use."""
    key = col("key")
    is_near_word_start = (
        shiftright(key, DEPTH_SHIFT).bitwiseAND(7) <= SHORT_CONTEXT_BYTES
    )
    word_bits = when(is_near_word_start, key.bitwiseAND(~WINDOW_MASK)).otherwise(
        WINDOW_SIZE << DEPTH_SHIFT
    )
    short_events = events.groupBy(
        word_bits.bitwiseOR(key.bitwiseAND(SHORT_MASK)).alias("key")
    )
    short_events = short_events.agg(F.sum("count").alias("count")).toArrow()
    counts = short_events["count"].to_numpy()
    return count_contexts(_get_event_keys(short_events), counts, counts, short=True)


def _filter_frequent_events(events: DataFrame, max_events: int) -> DataFrame:
    n_events, min_count = 0, 1 << 62
    histogram = events.groupBy(floor(4 * log2("count"))).agg(F.min("count"), count("*"))
    for _, bucket_min, bucket_size in sorted(histogram.collect(), reverse=True):
        n_events += bucket_size
        min_count = bucket_min if n_events <= max_events else min_count
    return events.where(col("count") >= min_count)


def _compute_partial_costs(requests: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute the `cost` of each request's `key`, partially aggregated by `row`.

    A stream's counts stay in memory while its requests are processed batch by batch.
    """
    short_counters = model.contexts.short
    mixer = model.mixer

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_stream = None
        buffered = []
        predictors = None
        for batch in batches:
            sort_keys = batch["turn"].to_numpy()
            boundaries = [0, *(np.flatnonzero(np.diff(sort_keys)) + 1), len(batch)]
            for start, stop in zip(boundaries, boundaries[1:]):
                chunk, (chunk_stream, is_request) = batch[start:stop], divmod(
                    sort_keys[start], 2
                )
                if chunk_stream != current_stream:
                    current_stream = chunk_stream
                    buffered = []
                    predictors = None
                if not is_request:
                    buffered.append(chunk)
                    continue
                predictors = predictors or build_stream_predictors(
                    short_counters.value, pa.Table.from_batches(buffered, batch.schema)
                )
                row_ids, inverse_idx = np.unique(
                    chunk["row"].to_numpy(), return_inverse=True
                )
                sums = np.zeros(len(row_ids), np.int64)
                np.add.at(
                    sums,
                    inverse_idx,
                    mixer.cost_in_units(predictors, _get_event_keys(chunk)),
                )
                yield pa.record_batch({"row": row_ids, "cost": sums})

    requests = model.contexts.dealt(requests).drop("parts")
    combined = (
        model.contexts.streams()
        .unionByName(requests, allowMissingColumns=True)
        .repartition("stream")
    )
    combined = combined.withColumn(
        "turn", 2 * col("stream") + col("row").isNotNull().cast("int")
    ).drop("stream")
    return combined.sortWithinPartitions("turn").mapInArrow(
        score_partition, "row long, cost long"
    )
