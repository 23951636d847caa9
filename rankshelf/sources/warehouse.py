"""The output location of the jobs."""

from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from rankshelf.model import SCHEMAS
from rankshelf.sources.scratch import scratch_folder
from rankshelf.sources.table import PARTITION_BY_RUN, UNPARTITIONED, Table


@dataclass(frozen=True)
class Warehouse:
    """A folder of tables, each created on first use.

    `grain` is the partition expression for a new history table. `PARTITION_BY_RUN` suits the hourly jobs,
    which then rewrite only the current run; `PARTITION_BY_DAY` produces fewer files for a bulk import.

    If `database` is set, every table written is also registered as a view in Spark's catalog and can be
    queried with SQL: `dashboard/hourly_impressions` becomes `<database>.hourly_impressions`.
    """

    spark: SparkSession
    root: str
    grain: str = PARTITION_BY_RUN
    database: str | None = None

    def __post_init__(self):
        if self.database is not None:
            if not self.database.isidentifier():
                raise ValueError(f"{self.database!r} is not a plain database name")
            location = f"{self.root}/_databases/{self.database}"
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION ?", [location]
            )

    @classmethod
    def temporary(
        cls, spark: SparkSession, grain: str = PARTITION_BY_RUN
    ) -> "Warehouse":
        """Create an empty warehouse in the shared scratch folder, scoped to the application's lifetime."""
        return cls(spark, scratch_folder(spark, "warehouse"), grain)

    def __getitem__(self, name: str) -> Table:
        """Return a handle to the named table, whether or not it exists."""
        view = self.database and f"{self.database}.{name.rpartition('/')[2]}"
        return Table(self.spark, f"{self.root}/{name}", view)

    def table(
        self, name: str, schema: StructType | str, partition_by: str = UNPARTITIONED
    ) -> Table:
        """Return the named table, creating it if it does not exist."""
        return self[name].create_if_absent(schema, partition_by)

    def history(self) -> Table:
        """Return the seven-column `positions` table, creating it if it does not exist."""
        return self.table("positions", SCHEMAS["positions"], self.grain)

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream that writes to this warehouse."""
        return f"{self.root}/_checkpoints/{stream_name}"
