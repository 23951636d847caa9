"""Filter, read and overwrite whole runs in tables that have a `created_at` column."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rankshelf.functions.clock import timestamp_ntz_literal
from rankshelf.operators.grid import sharded_cross_join
from rankshelf.session import create_local_df
from rankshelf.sources.scratch import materialize
from rankshelf.sources.table import Table


@dataclass(frozen=True)
class Runs:
    """The runs that a job processes, with one timestamp per run in `stamps`.

    The hourly job sets `only` to its single run, which becomes a filter that is pushed down to Parquet. A backfill
    keeps its runs in a materialized table: Spark broadcasts it if it is small enough, and otherwise splits skewed runs.
    """

    stamps: DataFrame
    only: datetime | None = None

    @classmethod
    def single(cls, spark: SparkSession, timestamp: datetime) -> "Runs":
        """Return the single run that started at `timestamp`, a naive datetime in Moscow local time."""
        if timestamp.tzinfo:
            raise ValueError("a stamp is a Moscow wall time, without a zone")
        return cls(
            create_local_df(spark, [(timestamp,)], "created_at timestamp_ntz"),
            timestamp,
        )

    @classmethod
    def found_in(cls, df: DataFrame) -> "Runs":
        """Return the distinct runs in `df`."""
        return cls(materialize(df.select("created_at").dropna().distinct()))

    def repeat(self, df: DataFrame) -> DataFrame:
        """Cross join `df` with these runs, adding each run's `created_at`."""
        if self.only:
            return df.select(timestamp_ntz_literal(self.only).alias("created_at"), "*")
        return sharded_cross_join(self.stamps, df, shard_by="created_at")

    def keep(self, df: DataFrame) -> DataFrame:
        """Return the rows that belong to these runs."""
        if self.only:
            return df.where(col("created_at") == timestamp_ntz_literal(self.only))
        return df.join(
            self.stamps.toDF("run"), col("created_at") == col("run"), "left_semi"
        )

    def drop(self, df: DataFrame) -> DataFrame:
        """Return the rows that do not belong to these runs, including those with a null `created_at`."""
        if self.only:
            return df.where(
                ~col("created_at").eqNullSafe(timestamp_ntz_literal(self.only))
            )
        return df.join(
            self.stamps.toDF("run"), col("created_at") == col("run"), "left_anti"
        )

    def read(self, table: Table) -> DataFrame:
        """Read the rows for these runs from `table`."""
        return self.keep(table.read_touched(self.stamps))

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite these runs in `table` with `df` in a single commit, and read them back."""
        return self.keep(
            table.rewrite(
                self.stamps, lambda existing: self.drop(existing).unionByName(df)
            )
        )
