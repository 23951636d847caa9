"""Mix sources to target weights by sampling documents against a hash threshold.

A source whose target exceeds its size is repeated for as many full epochs as fit. The remainder of the target is
filled with the lowest-hash documents. To find the threshold without sorting, tokens are summed by source and hash
bucket, and only the bucket in which the target is reached is refined further. No task ever holds more of a source
than its histogram.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    posexplode,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from rankshelf.llm.frames import broadcast_if_small, unique_column_name, with_row_index
from rankshelf.sources.scratch import materialize

HASH_BITS = 60
BUCKET_BITS = 10


@dataclass(frozen=True)
class MixPlan:
    """Sampling rules per `source` and `budget`.

    Each rule holds the `source_size`, the `target`, the number of full `epochs`, and the hash `threshold` below
    which a document gets one extra copy.
    """

    rules: DataFrame
    source: str
    doc_id: str
    seed: int


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float] = (1.0,),
    max_epochs: int = 3,
    size_col: str = "size",
    source_col: str = "source",
    id_col: str = "doc_id",
    seed: int = 0,
) -> MixPlan:
    """Plan one mix for each of the `budgets`, given as fractions of the total token count in `size_col`.

    `weights` has two columns: source and weight. Each target is capped at `max_epochs` times the source size, and
    the excess is redistributed to the other sources by weight. A source misses its target by at most half a
    document. The mixes are nested: a smaller budget never samples more copies of a document than a larger one.

    A null source is treated like any other, and a source without a positive weight contributes nothing. A null or
    negative size counts as 0. Rows with the same id, including a null id, are included or excluded together.
    """
    token_count = greatest(col(size_col).cast("long"), lit(0))
    hashed_docs = docs.select(
        _null_safe_key(source_col).alias("source"),
        _sampling_hash(id_col, seed).alias("draw"),
        token_count.alias("tokens"),
    )
    weights = (
        weights.toDF("name", "weight")
        .groupBy(_null_safe_key("name").alias("source"))
        .agg(F.max("weight").alias("weight"))
    )
    source_sizes = hashed_docs.groupBy("source").agg(
        F.sum("tokens").alias("source_size")
    )
    quotas = _compute_quotas(
        materialize(source_sizes.join(weights, "source", "left")), budgets, max_epochs
    )
    rules = quotas.join(
        _compute_sampling_thresholds(hashed_docs.where("tokens > 0"), quotas),
        ["source", "budget"],
        "left",
    )
    return MixPlan(
        materialize(rules.fillna({"threshold": 0}).drop("wanted")),
        source_col,
        id_col,
        seed,
    )


def apply_mix(docs: DataFrame, plan: MixPlan, budget_index: int = 0) -> DataFrame:
    """Add `source_size`, `target` and the number of `copies` of each row in the mix at `budget_index`.

    Rows whose source is not in the plan are dropped. Existing columns with these names are overwritten, and
    empty input produces empty output.
    """
    docs_with_rules, rule_col = _with_sampling_rules(docs, plan, budget_index)
    rule = col(rule_col)
    new_columns = {
        "source_size": rule["source_size"],
        "target": rule["target"],
        "copies": _copy_count(rule, plan),
    }
    return docs_with_rules.withColumns(new_columns).drop(rule_col)


def sample_mix(docs: DataFrame, plan: MixPlan, budget_index: int = 0) -> DataFrame:
    """Return the mix at `budget_index`: each row, with all columns, repeated `copies` times (see `apply_mix`)."""
    docs_with_rules, rule_col = _with_sampling_rules(docs, plan, budget_index)
    return docs_with_rules.withColumn(
        rule_col, explode(array_repeat(lit(0), _copy_count(col(rule_col), plan)))
    ).drop(rule_col)


def assign_round_robin_weights(
    docs: DataFrame, weights: Sequence[float], source_col: str = "source"
) -> DataFrame:
    """Assign `weights` round-robin to the sources, sorted in code-point order with nulls last."""
    sources = docs.select(col(source_col).alias("source")).distinct()
    indexed_sources, _ = with_row_index(sources, [asc_nulls_last("source")], "turn")
    weight_index = (col("turn") % len(weights)).cast("int")
    return indexed_sources.select(
        "source",
        get(lit([float(weight) for weight in weights]), weight_index).alias("weight"),
    )


def _null_safe_key(source_col: str) -> Column:
    """Wrap the source in a struct. Null struct fields compare equal, so a null source needs no special handling."""
    return struct(col(source_col).alias("name"))


def _sampling_hash(id_col: str, seed: int) -> Column:
    return shiftrightunsigned(xxhash64(id_col, lit(seed)), 64 - HASH_BITS)


def _with_sampling_rules(
    docs: DataFrame, plan: MixPlan, budget_index: int
) -> tuple[DataFrame, str]:
    rule_col = unique_column_name(docs, "mix_rule")
    rules = broadcast_if_small(
        plan.rules.where(col("budget") == budget_index).select(
            struct("*").alias(rule_col)
        )
    )
    return (
        docs.join(rules, _null_safe_key(plan.source) == col(rule_col)["source"]),
        rule_col,
    )


def _copy_count(rule: Column, plan: MixPlan) -> Column:
    return rule["epochs"] + (
        _sampling_hash(plan.doc_id, plan.seed) < rule["threshold"]
    ).cast("int")


def _compute_quotas(
    sources: DataFrame, budgets: Sequence[float], max_epochs: int
) -> DataFrame:
    """Compute the token `target` per source and budget, split into full `epochs` and a remainder (`wanted`)."""
    token_cap = when(
        col("weight") > 0, col("source_size") * float(max_epochs)
    ).otherwise(0.0)
    scales = [_tokens_per_weight(sources, token_cap, budget) for budget in budgets]
    targets = [
        when(token_cap > 0, least(token_cap, col("weight") * scale)).otherwise(0.0)
        for scale in scales
    ]
    quotas = sources.select(
        "source", "source_size", posexplode(array(*targets)).alias("budget", "target")
    )
    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0)).cast("int")
    return quotas.withColumns(
        {"epochs": epochs, "wanted": col("target") - epochs * col("source_size")}
    )


def _tokens_per_weight(sources: DataFrame, token_cap: Column, budget: float) -> float:
    """Compute tokens per unit of weight by water-filling: redistribute the excess over `token_cap` until stable."""
    scale, prev_num_uncapped = 0.0, None
    while True:
        is_uncapped = (token_cap > 0) & (col("weight") * scale < token_cap)
        total_tokens, capped_tokens, uncapped_weight, num_uncapped = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_uncapped, 0.0).otherwise(token_cap)),
            F.sum(when(is_uncapped, col("weight").cast("double"))),
            count_if(is_uncapped),
        ).first()
        if num_uncapped in (0, prev_num_uncapped):
            return scale
        scale = max(scale, (budget * total_tokens - capped_tokens) / uncapped_weight)
        prev_num_uncapped = num_uncapped


def _compute_sampling_thresholds(
    hashed_docs: DataFrame, quotas: DataFrame
) -> DataFrame:
    """Find the hash `threshold` per source and budget that selects as close to `wanted` tokens as possible."""
    pending_searches = quotas.where("wanted > 0").select(
        "source", "budget", "wanted", lit(0).alias("parent")
    )
    threshold_dfs = []
    for shift in range(HASH_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        bucket = shiftright("draw", shift)
        histogram = hashed_docs.groupBy("source", bucket.alias("bucket")).agg(
            F.sum("tokens").alias("tokens"),
            F.min("draw").alias("lowest"),
            F.max("draw").alias("highest"),
        )
        cumulative_tokens = F.sum("tokens").over(
            Window.partitionBy("source", "parent").orderBy("bucket")
        )
        boundary_buckets = materialize(
            histogram.withColumn("parent", shiftright("bucket", BUCKET_BITS))
            .withColumn("before", cumulative_tokens - col("tokens"))
            .join(pending_searches, ["source", "parent"])
            .withColumn("wanted", col("wanted") - col("before"))
            .where("wanted >= 0 AND wanted < tokens")
        )
        threshold = col("lowest") + (2 * col("wanted") >= col("tokens")).cast("long")
        threshold_dfs.append(
            boundary_buckets.where("lowest = highest").select(
                "source", "budget", threshold.alias("threshold")
            )
        )
        pending_searches = boundary_buckets.where("lowest < highest").selectExpr(
            "source", "budget", "wanted", "bucket AS parent"
        )
        if pending_searches.isEmpty():
            break
        buckets_to_refine = broadcast_if_small(
            pending_searches.select("source", "parent")
        )
        hashed_docs = materialize(
            hashed_docs.withColumn("parent", bucket).join(
                buckets_to_refine, ["source", "parent"], "semi"
            )
        )
    return reduce(DataFrame.union, threshold_dfs)
