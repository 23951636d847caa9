"""Corpus table access and default settings shared by the named queries and the pipeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rankshelf.llm.mixing import MixPlan, assign_round_robin_weights, plan_mix
from rankshelf.llm.toxicity import ClassifierChain, train_chain

TOXICITY_THRESHOLD = 0.5
SOURCE_WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of a corpus table: `documents`, `labels`, `pages` or `embeddings`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def train_toxicity_chain(documents: DataFrame, labels: DataFrame) -> ClassifierChain:
    """Train a classifier chain on `labels` that predicts spam (quality 0) first, then toxicity."""
    return train_chain(
        documents, labels.withColumn("spam", 1 - col("quality")), ("spam", "toxic")
    )


def build_default_mix_plan(sizes: DataFrame) -> MixPlan:
    """Plan a mix the same size as the corpus, with source weights 5, 2 and 1 assigned round-robin."""
    return plan_mix(
        sizes, assign_round_robin_weights(sizes, SOURCE_WEIGHTS), max_epochs=MAX_EPOCHS
    )
