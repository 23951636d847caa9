"""Dashboard filters."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rankshelf.functions.clock import timestamp_ntz_literal
from rankshelf.sources.inputs import Snapshot


@dataclass(frozen=True)
class Selection:
    """Filters on run time (`start` inclusive, `end` exclusive) and `cities`. Unset filters are ignored."""

    start: datetime | None = None
    end: datetime | None = None
    cities: Sequence[str] | None = None

    def apply(self, positions: DataFrame) -> DataFrame:
        """Filter `positions` using predicates that can be pushed down to the Parquet scan."""
        if self.start is not None:
            positions = positions.where(
                col("created_at") >= timestamp_ntz_literal(self.start)
            )
        if self.end is not None:
            positions = positions.where(
                col("created_at") < timestamp_ntz_literal(self.end)
            )
        if self.cities is not None:
            positions = positions.where(col("city").isin(list(self.cities)))
        return positions

    def read(self, history: Snapshot) -> DataFrame:
        """Read the matching history rows, pruning partitions outside the date range."""
        first_day, last_day = (
            bound and bound.date() for bound in (self.start, self.end)
        )
        return self.apply(history.read(first_day, last_day))
