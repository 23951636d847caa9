"""Run a corpus through pipeline stages, checkpointing each result so that an interrupted run can be resumed."""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from rankshelf.llm.recipe import read_table
from rankshelf.sources.folder import Folder

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

SUCCESS_FILE = "_SUCCESS"
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
PLAN_FILE = "_plan.txt"


class StageResult(NamedTuple):
    """A stage's Parquet output path and row count, and whether the output was reused from a previous run."""

    name: str
    path: str
    rows: int
    reused: bool


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    output_dir: str,
) -> Iterator[StageResult]:
    """Apply the named `stages` to the `documents` table in `data_dir`, yielding each result once it is written.

    Each stage writes to `<output_dir>/<number>_<name>/attempt-<n>`. Completed stages are skipped, even if their
    output is empty. An incomplete attempt is left in place, and the retry writes to a new directory. Raises
    `ValueError` if `output_dir` was created for different stages or a different `data_dir`.
    """
    _write_or_validate_plan(
        Folder(spark, output_dir),
        "\n".join([data_dir.rstrip("/"), *(name for name, _ in stages)]),
    )
    docs = read_table(spark, data_dir, "documents")
    for number, (name, stage) in enumerate(stages, 1):
        stage_dir = f"{output_dir}/{number}_{name}"
        attempts = [
            f"{stage_dir}/{attempt}" for attempt in Folder(spark, stage_dir).names()
        ]
        completed_path = next(
            (path for path in attempts if Folder(spark, path).holds(SUCCESS_FILE)), None
        )
        path = completed_path or f"{stage_dir}/attempt-{len(attempts) + 1}"
        if not completed_path:
            stage(spark, docs, data_dir).write.options(
                **SUCCESS_MARKER_OPTIONS
            ).parquet(path)
        docs = spark.read.parquet(path)
        yield StageResult(name, path, docs.count(), reused=completed_path is not None)


def _write_or_validate_plan(output_dir: Folder, plan: str) -> None:
    if not output_dir.holds(PLAN_FILE):
        output_dir.publish_text(PLAN_FILE, plan)
    elif (existing_plan := output_dir.read_text(PLAN_FILE)) != plan:
        raise ValueError(
            f"the output folder belongs to another run: {', '.join(existing_plan.splitlines())}"
        )
