"""Named queries for the corpus operators. Each takes a SparkSession and a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, lit, nvl

from rankshelf.llm import recipe
from rankshelf.llm.extraction import infer_templates, extract_main_text
from rankshelf.llm.frames import word_count
from rankshelf.llm.language_model import (
    fingerprint,
    score_distinct_texts,
    train_language_model,
)
from rankshelf.llm.minhash import near_duplicates
from rankshelf.llm.mixing import apply_mix
from rankshelf.llm.neighbours import embedding_duplicates
from rankshelf.llm.pieces import encode_and_verify
from rankshelf.llm.quality import evaluate_quality
from rankshelf.llm.recipe import read_table
from rankshelf.llm.sharding import assign_hilbert_shards, write_shards
from rankshelf.llm.signatures import MinHash
from rankshelf.llm.token_counts import count_tokens
from rankshelf.llm.toxicity import score_toxicity
from rankshelf.llm.unigram import count_unigrams, score_unigrams
from rankshelf.sources.scratch import materialize, scratch_folder

NUM_SHARDS = 16
SHARD_DIMENSIONS = ("lang", "source", "size")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the SentencePiece tokens in each document."""
    return count_tokens(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_tokens"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards with equal row counts, clustered by language, source and size.

    The shards are written to the shared scratch directory, and the result is built by reading them back.
    """
    content = nvl("text", lit("")).cast("binary")
    size = (length(content).cast("long") + 1).alias("size")
    checksum = crc32(content).alias("text_crc32")
    documents = read_table(spark, data_dir, "documents").withColumn("size", size)
    sharded = assign_hilbert_shards(documents, SHARD_DIMENSIONS, NUM_SHARDS)
    path = f"{scratch_folder(spark, 'shards')}/documents"
    write_shards(sharded, path)
    reloaded = spark.read.schema(sharded.schema).parquet(path)
    balance_strategy = lit("rows").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return reloaded.select(
        "doc_id",
        size,
        checksum,
        balance_strategy,
        "shard",
        "slot",
        grown_shard,
        "curve_index",
    )


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they decode to the original text."""
    encoded = encode_and_verify(read_table(spark, data_dir, "documents"))
    return encoded.select("doc_id", "ids", "n_tokens", "round_trip")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's spam and toxicity probabilities and whether it is classified as toxic."""
    documents = read_table(spark, data_dir, "documents")
    scored = score_toxicity(
        documents,
        recipe.train_toxicity_chain(documents, read_table(spark, data_dir, "labels")),
    )
    is_toxic = col("p_toxic") >= recipe.TOXICITY_THRESHOLD
    return scored.select(
        "doc_id",
        is_toxic.alias("toxic"),
        (~is_toxic).alias("kept"),
        "p_toxic",
        "p_spam",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, with its source's size and target."""
    documents = read_table(spark, data_dir, "documents")
    sizes = materialize(
        documents.select("doc_id", "source", word_count("text").alias("size"))
    )
    mixed = apply_mix(sizes, recipe.build_default_mix_plan(sizes))
    sampled_words = (col("size") * col("copies")).alias("taken")
    return mixed.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def document_lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under context-mixing and unigram models trained on an 80% split."""
    is_held_out = (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(1)
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", is_held_out.alias("held_out"), "text"
    )
    train_docs = documents.where("NOT held_out")
    scores = score_distinct_texts(documents, train_language_model(train_docs))
    scored = score_unigrams(
        documents.withColumn("fingerprint", fingerprint("text")),
        count_unigrams(train_docs),
    )
    return scored.join(scores, "fingerprint", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "bits_per_byte",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing its host's template boilerplate."""
    pages = read_table(spark, data_dir, "pages")
    extracted = extract_main_text(pages, infer_templates(pages))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate edges and cluster within its label, at cosine similarity >= 0.98."""
    return embedding_duplicates(read_table(spark, data_dir, "embeddings"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's length, repetition and language divergence metrics, with a pass/fail flag."""
    return evaluate_quality(read_table(spark, data_dir, "documents"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, at Jaccard similarity >= 85% over five-word shingles."""
    return near_duplicates(
        read_table(spark, data_dir, "documents"), MinHash(percent=85)
    )
