"""Parquet tables with atomic, crash-safe commits.

Spark's built-in `append` and `overwrite` modes expose partial results while they commit, and an
interrupted overwrite has already deleted the old rows. Here each write goes to a new folder using the
standard Parquet writer, and becomes visible only once a small manifest references it:

    <table>/write=<id>/part=<day, run or bucket>/*.parquet
    <table>/_manifests/<version>.json

Data is never deleted, so a DataFrame stays pinned to the snapshot it was read from. External readers
use a catalog view, which every commit points at the live folders. A table supports one writer at a
time. If two writers race, the second fails, but only on a file system whose rename never overwrites. On
a cluster with a transactional table format, only this class needs to be replaced.
"""

import json
import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from rankshelf.sources.folder import Folder

PARTITION_BY_RUN = "created_at"
PARTITION_BY_DAY = "cast(created_at as date)"
UNPARTITIONED = "'all'"

NO_SUCCESS_FILE = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


@dataclass(frozen=True)
class _Manifest:
    """Metadata for one table snapshot. Its size grows with the length of the history, not the row count."""

    schema: dict
    partition_by: str
    version: int = 0
    writes: dict[str, list[str]] = field(default_factory=dict)
    load_ids: list[str] = field(default_factory=list)

    def label(self) -> Column:
        """Return a row's partition value as a path-safe string. Day and run values start with their ISO date."""
        return expr(
            f"coalesce(replace(replace(string({self.partition_by}), ' ', '_'), ':', '-'), 'undated')"
        )

    def parts(
        self, first_day: date | None = None, last_day: date | None = None
    ) -> list[str]:
        """List the stored partitions. Day or run partitions can be pruned to an inclusive date range."""
        if self.partition_by == UNPARTITIONED or not (first_day or last_day):
            return list(self.writes)
        low = (first_day or date.min).isoformat()
        high = (last_day or date.max).isoformat()
        return [part for part in self.writes if low <= part[: len(high)] <= high]


class Table:
    """A partitioned Parquet table with atomic writes, optionally exposed as the catalog view `view`."""

    def __init__(self, spark: SparkSession, path: str, view: str | None = None):
        self.spark = spark
        self.path = path
        self.view = view
        self._manifests = Folder(spark, f"{path}/_manifests")

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return self._has_version(0)

    def create_if_absent(
        self, schema: StructType | str, partition_by: str = UNPARTITIONED
    ) -> "Table":
        """Create the table, partitioned by a SQL expression. An existing table is left unchanged."""
        if not self.exists():
            struct_type = (
                StructType.fromDDL(schema) if isinstance(schema, str) else schema
            )
            self._publish(_Manifest(struct_type.toNullable().jsonValue(), partition_by))
        return self

    def version(self) -> int:
        """Return the latest version. Versions are contiguous, so an exponential search avoids a directory listing."""
        if not self.exists():
            raise FileNotFoundError(f"there is no table at {self.path}")
        version, step = 0, 1
        while step:
            if self._has_version(version + step):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version

    def read(
        self,
        first_day: date | None = None,
        last_day: date | None = None,
        version: int | None = None,
    ) -> DataFrame:
        """Read the latest snapshot, or `version`. Day or run partitions outside the range are pruned before listing."""
        manifest = self._current() if version is None else self._manifest(version)
        return self._scan(manifest, manifest.parts(first_day, last_day))

    def appended_between(self, old_version: int, new_version: int) -> DataFrame | None:
        """Return the rows appended between two versions, or None if any existing rows were replaced."""
        old = self._manifest(old_version)
        new = self._manifest(new_version)
        if any(
            new.writes.get(part, [])[: len(writes)] != writes
            for part, writes in old.writes.items()
        ):
            return None
        added = {
            part: writes[len(old.writes.get(part, [])) :]
            for part, writes in new.writes.items()
        }
        return self._scan(replace(new, writes=added), added)

    def update_view(self) -> None:
        """Point the table's `view`, if any, at the current snapshot's folders. Called automatically on commit."""
        if not self.view:
            return
        manifest = self._current()
        schema = StructType.fromJson(manifest.schema)
        folders = ",".join(
            f"{write_dir}/part={part}"
            for part, writes in manifest.writes.items()
            for write_dir in writes
        )
        if folders:
            source = _quote_identifier(f"{self.path}/{{{folders}}}")
            select_sql = f"SELECT {', '.join(map(_quote_identifier, schema.names))} FROM parquet.{source}"
        else:
            null_columns = [
                f"CAST(NULL AS {field.dataType.simpleString()}) AS {_quote_identifier(field.name)}"
                for field in schema
            ]
            select_sql = f"SELECT {', '.join(null_columns)} WHERE false"
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.view} AS {select_sql}")

    def read_touched(self, df: DataFrame) -> DataFrame:
        """Read the current contents of the partitions that the rows of `df` belong to."""
        manifest = self._current()
        return self._scan(manifest, self._touched(manifest, df))

    def append(self, df: DataFrame, rebalance: bool = True) -> DataFrame:
        """Append `df` without deduplicating and return the rows written. Empty input creates no new version.

        With `rebalance` disabled, each task writes its own rows, which avoids shuffling large records.
        """
        return self._commit(self._current(), df, rebalance=rebalance)

    def overwrite(self, df: DataFrame, rebalance: bool = True) -> DataFrame:
        """Overwrite the data and schema with those of `df`, creating the table if needed. Return the rows written."""
        manifest = self.create_if_absent(df.schema)._current()
        new_manifest = replace(manifest, schema=df.schema.toNullable().jsonValue())
        return self._commit(
            new_manifest, df, replaced=manifest.parts(), rebalance=rebalance
        )

    def rewrite(
        self,
        updates_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        load_id: str | None = None,
    ) -> DataFrame:
        """Overwrite the partitions affected by `updates_df` with the result of `transform` on their existing rows.

        Other partitions are neither read nor written. A `load_id` is an idempotency key: it is committed
        with the rows, and a later call with the same id is a no-op. Returns the rows written.
        """
        manifest = self._current()
        if load_id in manifest.load_ids:
            return self._scan(manifest, ())
        if load_id is not None:
            manifest = replace(manifest, load_ids=[*manifest.load_ids, load_id])
        affected_parts = self._touched(manifest, updates_df)
        return self._commit(
            manifest,
            transform(self._scan(manifest, affected_parts)),
            replaced=affected_parts,
        )

    def upsert(self, df: DataFrame, key: Sequence[str]) -> None:
        """Upsert `df`, replacing all rows with the same non-null `key`. The key must determine the partition."""
        self.rewrite(
            df,
            lambda existing_df: existing_df.join(
                df, list(key), "left_anti"
            ).unionByName(df),
        )

    def unused_folders(self) -> list[str]:
        """List replaced or uncommitted data folders, which a retention policy can clean up once they are old enough."""
        live_writes = self._current().writes
        return [
            f"{self.path}/{write_dir}/{part_dir}"
            for write_dir in Folder(self.spark, self.path).names()
            if write_dir.startswith("write=")
            for part_dir in Folder(self.spark, f"{self.path}/{write_dir}").names()
            if write_dir not in live_writes.get(part_dir.removeprefix("part="), ())
        ]

    def _commit(
        self,
        manifest: _Manifest,
        df: DataFrame,
        replaced: Collection[str] = (),
        rebalance: bool = True,
    ) -> DataFrame:
        schema = StructType.fromJson(manifest.schema)
        if sorted(df.columns) != sorted(schema.names):
            raise ValueError(
                f"{self.path} has the columns {schema.names}, not {df.columns}"
            )
        output_df = df.to(schema).withColumn("part", manifest.label())
        if rebalance:
            # Adaptive query execution splits large partitions across tasks and coalesces small ones.
            output_df = output_df.hint(
                "rebalance",
                *([] if manifest.partition_by == UNPARTITIONED else ["part"]),
            )
        write_dir = f"write={uuid.uuid4().hex}"
        output_df.write.options(**NO_SUCCESS_FILE).partitionBy("part").parquet(
            f"{self.path}/{write_dir}"
        )

        folder = Folder(self.spark, f"{self.path}/{write_dir}")
        added = {
            name.removeprefix("part="): [write_dir]
            for name in folder.names()
            if name.startswith("part=")
        }
        if not added:
            folder.remove_if_empty()
        if added or replaced:
            retained = {
                part: manifest.writes[part]
                for part in sorted(manifest.writes.keys() - set(replaced))
            }
            merged = {
                part: retained.get(part, []) + added.get(part, [])
                for part in retained | added
            }
            self._publish(
                replace(manifest, version=manifest.version + 1, writes=merged)
            )
        return self._scan(replace(manifest, writes=added), added)

    def _scan(self, manifest: _Manifest, parts: Collection[str]) -> DataFrame:
        schema = StructType.fromJson(manifest.schema)
        folders = [
            f"{self.path}/{write_dir}/part={part}"
            for part in parts
            for write_dir in manifest.writes[part]
        ]
        if not folders:
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(*folders)

    @staticmethod
    def _touched(manifest: _Manifest, df: DataFrame) -> list[str]:
        if not manifest.writes or manifest.partition_by == UNPARTITIONED:
            return list(manifest.writes)
        parts_df = df.select(manifest.label())
        input_parts = {
            part
            for (part,) in (parts_df if df.isLocal() else parts_df.distinct()).collect()
        }
        return [part for part in manifest.writes if part in input_parts]

    def _current(self) -> _Manifest:
        return self._manifest(self.version())

    def _manifest(self, version: int) -> _Manifest:
        return _Manifest(**json.loads(self._manifests.read_text(f"{version}.json")))

    def _has_version(self, version: int) -> bool:
        return self._manifests.holds(f"{version}.json")

    def _publish(self, manifest: _Manifest) -> None:
        self._manifests.publish_text(
            f"{manifest.version}.json", json.dumps(asdict(manifest))
        )
        self.update_view()


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
