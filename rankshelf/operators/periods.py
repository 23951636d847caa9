"""Range joins between timestamped events and the periods that contain them."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
    unix_date,
)

from rankshelf.functions.clock import truncate_to_day, timestamp_ntz_literal


class Span(NamedTuple):
    """The earliest and latest `created_at` of a table, as literals. Both are null if it has no timestamps."""

    first: Column
    last: Column

    @classmethod
    def of(cls, df: DataFrame) -> "Span":
        """Compute the `created_at` range of `df`."""
        bounds = df.agg(F.min("created_at"), F.max("created_at")).first()
        return cls(
            *[
                (
                    timestamp_ntz_literal(bound)
                    if bound
                    else lit(None).cast("timestamp_ntz")
                )
                for bound in bounds
            ]
        )


def join_periods(
    events: DataFrame,
    periods: DataFrame,
    join_keys: Sequence[str],
    start: Column,
    end: Column,
    span: Span,
) -> DataFrame:
    """Join each row of `events` to the `periods` that match on `join_keys` and contain its `created_at`.

    A period runs from `start` (inclusive) to `end` (exclusive), and is open-ended if `end` is null. It is
    exploded into one row per day within `span`, which must cover all events, and the day is added to the
    join key. Only rows from the same day are compared, and a hot key is partitioned by day.
    """
    event_time = col("created_at")
    first_day = _epoch_day(greatest(start, span.first))
    last_day = _epoch_day(least(end, span.last))
    periods_in_span = periods.where(span.last.isNotNull() & (first_day <= last_day))
    period_days = periods_in_span.withColumn(
        "on_day", explode(sequence(first_day, last_day))
    )
    joined = events.withColumn("on_day", _epoch_day(event_time)).join(
        period_days, [*join_keys, "on_day"]
    )
    return joined.where(
        (event_time >= start) & (end.isNull() | (event_time < end))
    ).drop("on_day")


def _epoch_day(timestamp: Column) -> Column:
    return unix_date(truncate_to_day(timestamp))
