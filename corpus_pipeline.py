"""Convert raw documents to token ids: filter by toxicity and quality, deduplicate, mix sources and tokenise.

Each stage takes a session, the previous stage's output and the data directory. Its result is materialized
to shared storage before the next stage starts, so losing an executor recomputes at most the current stage.

When run with `spark-submit corpus_pipeline.py --data FOLDER --output FOLDER`, the pipeline retains every
stage's output and resumes after the last completed stage on restart.
"""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rankshelf.llm import recipe
from rankshelf.llm.frames import word_count
from rankshelf.llm.minhash import drop_near_duplicates
from rankshelf.llm.mixing import sample_mix
from rankshelf.llm.pieces import encode_and_verify
from rankshelf.llm.quality import drop_low_quality
from rankshelf.llm.staging import run_stages
from rankshelf.llm.toxicity import drop_toxic
from rankshelf.sources.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier chain trained on the `labels` table.

    Documents with null text are kept. If there are no labels, all documents are kept.
    """
    classifier_chain = recipe.train_toxicity_chain(
        docs, recipe.read_table(spark, sf_dir, "labels")
    )
    return drop_toxic(docs, classifier_chain, ["toxic"], recipe.TOXICITY_THRESHOLD)


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, short, repetitive or atypical of their language."""
    return drop_low_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles.

    Each group keeps a single row with the lowest id. Rows with a null id are kept.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of words. Null is treated as its own source."""
    doc_sizes = materialize(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    return sample_mix(docs, recipe.build_default_mix_plan(doc_sizes))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with token `ids`, `n_tokens` and `round_trip`. Null text yields null ids."""
    return encode_and_verify(docs).drop("text")


STAGES = [
    ("toxicity", remove_toxic),
    ("quality_rules", remove_low_quality),
    ("near_duplicates", remove_near_duplicates),
    ("source_mix", mix_sources),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table. Extra columns are preserved; empty input yields empty output."""
    docs = recipe.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the stages missing from the output directory, and print each stage's row count, status and path."""
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data",
        required=True,
        help="the folder that holds documents.parquet and labels.parquet",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="a new folder, or that of a stopped run over the same data",
    )
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    for stage in run_stages(spark, STAGES, args.data, args.output):
        print(
            stage.name,
            stage.rows,
            "reused" if stage.reused else "written",
            stage.path,
            sep="\t",
            flush=True,
        )


if __name__ == "__main__":
    main()
