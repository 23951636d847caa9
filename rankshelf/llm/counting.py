"""Count per-word or per-byte keys in a corpus, using map-side aggregation to avoid one row per occurrence."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankshelf.llm.spans import slices

MAX_BUFFERED_KEYS = 1 << 23
ROWS_PER_BATCH = 1 << 16


def count_keys(
    docs: DataFrame, text_col: str, extract_keys: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Return each distinct 64-bit `key` that `extract_keys` finds in the texts, with its total `count`."""

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = np.empty(MAX_BUFFERED_KEYS, np.uint64)
        n_buffered = 0
        for texts in (chunk for batch in batches for chunk in slices(batch[0])):
            keys = extract_keys(texts)
            for chunk in np.split(
                keys, range(MAX_BUFFERED_KEYS, len(keys), MAX_BUFFERED_KEYS)
            ):
                if n_buffered + len(chunk) > MAX_BUFFERED_KEYS:
                    yield from _count_buffered_keys(buffer[:n_buffered])
                    n_buffered = 0
                buffer[n_buffered : (n_buffered := n_buffered + len(chunk))] = chunk
        if n_buffered:
            yield from _count_buffered_keys(buffer[:n_buffered])

    partial_counts = docs.select(text_col).mapInArrow(
        compute_partial_counts, "key long, count long"
    )
    return partial_counts.groupBy("key").agg(F.sum("count").alias("count"))


def _count_buffered_keys(keys: np.ndarray) -> list[pa.RecordBatch]:
    keys.sort()
    starts = np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1])
    counts = pa.table(
        {"key": keys[starts].view(np.int64), "count": np.diff(starts, append=len(keys))}
    )
    return counts.to_batches(ROWS_PER_BATCH)
