"""Scratch space on shared storage, so that intermediate results survive executor loss."""

import tempfile

from pyspark.sql import DataFrame, SparkSession

from rankshelf.session import is_local_mode
from rankshelf.sources.folder import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rankshelf-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty directory under the shared directory. It is deleted when the application exits."""
    return Folder(spark, get_shared_folder(spark)).temporary_child(prefix)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once by writing them to the shared directory and reading them back.

    This truncates the lineage like `checkpoint()`. Using Parquet also enables column pruning downstream
    and gives the planner the actual data size when it chooses a join strategy.
    """
    spark = rows.sparkSession
    path = f"{scratch_folder(spark, 'stage')}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
