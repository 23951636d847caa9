"""Read input tables by name."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rankshelf.model import SCHEMAS
from rankshelf.session import allow_duplicate_json_keys, apply_defaults
from rankshelf.sources.table import Table


@dataclass(frozen=True)
class Snapshot:
    """A view of an input that is isolated from later writes: either a `version` of a `table` or `exported` rows."""

    exported: DataFrame | None = None
    table: Table | None = None
    version: int | None = None

    def read(
        self, start_date: date | None = None, end_date: date | None = None
    ) -> DataFrame:
        """Read the snapshot. If it is partitioned by day or run, partitions outside the date range are pruned."""
        return (
            self.table.read(start_date, end_date, self.version)
            if self.table
            else self.exported
        )


class Inputs:
    """Exposes a directory's `model.SCHEMAS` tables as attributes, e.g. `Inputs(spark, data_dir).positions`.

    The directory can be a warehouse written by the jobs, a set of plain `<name>.parquet` exports, or
    a mix of both. Schemas are declared, never inferred.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.folder = data_dir

    @classmethod
    def tuned(cls, spark: SparkSession, data_dir: str) -> "Inputs":
        """Create `Inputs` and apply defaults for unset session settings. For entry points such as the named queries."""
        return cls(apply_defaults(spark), data_dir)

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(
                f"{name} is not one of the input tables {list(SCHEMAS)}"
            )
        return self.read(name)

    def read(
        self, name: str, start_date: date | None = None, end_date: date | None = None
    ) -> DataFrame:
        """Read a table. If it is partitioned by day or run, partitions outside the date range are pruned."""
        return self.snapshot(name).read(start_date, end_date)

    def snapshot(self, name: str) -> Snapshot:
        """Return a snapshot of a table's current state for repeatable reads."""
        if "body" in SCHEMAS[name]:
            allow_duplicate_json_keys(self.spark)
        table = Table(self.spark, f"{self.folder}/{name}")
        if table.exists():
            return Snapshot(table=table, version=table.version())
        return Snapshot(
            self.spark.read.schema(SCHEMAS[name]).parquet(
                f"{self.folder}/{name}.parquet"
            )
        )
