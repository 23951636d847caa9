"""Exact set similarity joins that avoid comparing all pairs.

Both joins use prefix filtering (Chaudhuri, Ganti and Kaushik, ICDE 2006; Xiao, Wang, Lin and Yu,
WWW 2008). With items ordered by ascending frequency, two sets with enough overlap must share one of
their rarest items. Candidates are generated from those prefixes only, so an item found in nearly every
set produces no candidates by itself, and there are still no false negatives.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    avg,
    ceil,
    col,
    count,
    count_if,
    desc,
    explode,
    inline,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
)

from rankshelf.operators.groups import aggregate_for_skew_join, with_group_size
from rankshelf.operators.stacking import union_by_name
from rankshelf.sources.scratch import materialize

SETS_PER_BLOCK = 256
# If at most this many sets contain an item or itemset, they are paired directly.
FREQUENT_ITEM_THRESHOLD = 16


def find_overlapping_sets(members: DataFrame, min_overlap: int) -> DataFrame:
    """Find the pairs of sets that share at least `min_overlap` items.

    `members` has one row per `owner` (the set ID) and `item`, both non-null, and is read more than once.
    Returns `owner_a` < `owner_b` and their intersection size, `shared`.
    """
    shared_members = with_group_size(members, ["item"], "frequency").where(
        "frequency > 1"
    )
    frequency_window = Window.partitionBy("owner").orderBy(desc("frequency"), "item")
    ranked = materialize(
        shared_members.withColumn("place", row_number().over(frequency_window))
    )
    frequent_items, itemsets = _find_frequent_itemsets(ranked, min_overlap)
    flagged = ranked.join(
        frequent_items.withColumn("popular", lit(True)), "item", "left"
    ).selectExpr(
        "owner",
        "item",
        "frequency",
        f"place < {min_overlap} or popular is not null as common",
    )

    rare_members = flagged.where("not common").drop("common")
    candidates = (
        union_by_name(
            _find_owner_pairs(rare_members, "item").withColumn("rare", lit(True)),
            _find_owner_pairs(itemsets, "combination"),
        )
        .groupBy("owner_a", "owner_b")
        .agg(count("rare").alias("rare_shared"))
    )

    # Count the remaining overlap: items flagged common in either set that the other set also contains.
    # An item flagged common in both matches in both directions, so count it from the first owner only.
    both_directions = array(
        struct(col("owner_a").alias("owner"), col("owner_b").alias("other")),
        struct(col("owner_b").alias("owner"), col("owner_a").alias("other")),
    )
    other_members = flagged.select(
        col("owner").alias("other"), "item", col("common").alias("common_in_both")
    )
    is_unique_match = F.expr(
        "common_in_both is not null and (not common_in_both or owner < other)"
    )
    return (
        candidates.select("*", inline(both_directions))
        .join(flagged.where("common").select("owner", "item"), "owner", "left")
        .join(other_members, ["other", "item"], "left")
        .groupBy("owner_a", "owner_b")
        .agg((F.max("rare_shared") + count_if(is_unique_match)).alias("shared"))
        .where(col("shared") >= min_overlap)
    )


def find_similar_sets(
    sets: DataFrame, group_cols: Sequence[str], threshold: float
) -> DataFrame:
    """Find the pairs of sets that match on `group_cols` and have a Jaccard similarity of at least `threshold`.

    `sets` has one row per `owner` with its distinct `items` as an array, and is read more than once.
    Returns `owner_a`, `owner_b` and `similarity`, with one row per unordered pair.
    """
    # Represent the threshold as a fraction so that a similarity exactly equal to it is never lost to rounding.
    p, q = Fraction(str(threshold)).as_integer_ratio()
    sized_sets = sets.select(
        *group_cols, "owner", "items", size("items").alias("size")
    ).where("size > 0")
    candidates = (
        _find_short_set_candidates(sized_sets, group_cols, p, q)
        .union(_find_long_set_candidates(sized_sets, group_cols, p, q))
        .distinct()
    )
    owner_items = sets.select("owner", "items")
    return (
        candidates.join(
            _add_column_suffix(owner_items, "a", "owner", "items"), "owner_a"
        )
        .join(_add_column_suffix(owner_items, "b", "owner", "items"), "owner_b")
        .withColumn("shared", size(array_intersect("items_a", "items_b")))
        .withColumn("either", size("items_a") + size("items_b") - col("shared"))
        .where(f"shared * {q} >= either * {p}")
        .selectExpr("owner_a", "owner_b", "shared / either as similarity")
    )


def _find_frequent_itemsets(
    ranked: DataFrame, min_overlap: int
) -> tuple[DataFrame, DataFrame]:
    """Return the frequent items that are cheaper to join as larger itemsets, and the sets containing those itemsets.

    Two sets with enough overlap also share the itemset of their rarest two, three or more shared items. A frequent
    itemset can therefore be replaced by its extensions with each more frequent item without losing a pair. Itemsets
    grow one item at a time, wherever that at least halves the join cost; those of truly similar sets stay unchanged.
    """
    next_items = ranked.selectExpr("owner", "item as next_item", "place as next_place")
    itemsets = (
        ranked.where(col("place") >= min_overlap)
        .withColumn("combination", xxhash64("item"))
        .drop("frequency")
    )
    itemsets = with_group_size(itemsets, ["combination"], "frequency")
    frequent_items, final_itemsets = itemsets.select("item").limit(0), [
        itemsets.limit(0)
    ]
    for items_needed in range(min_overlap - 1, 0, -1):
        fanout = aggregate_for_skew_join(
            itemsets, ["combination"], avg(col("place") - items_needed).alias("choices")
        )
        frequent_itemsets = itemsets.join(fanout, "combination").where(
            f"frequency > {FREQUENT_ITEM_THRESHOLD} and frequency > 4 * choices"
        )
        extended = (
            frequent_itemsets.join(next_items, "owner")
            .where(f"next_place < place and next_place >= {items_needed}")
            .selectExpr(
                "owner",
                "next_place as place",
                "combination as parent",
                "xxhash64(combination, next_item) as combination",
            )
        )
        extended = materialize(with_group_size(extended, ["combination"], "frequency"))
        if extended.isEmpty():
            break
        join_costs = aggregate_for_skew_join(
            extended, ["parent"], F.sum("frequency").alias("work")
        ).toDF("combination", "work")
        with_costs = itemsets.join(join_costs, "combination", "left").withColumn(
            "gains", F.expr("2 * work < frequency * frequency")
        )
        replaced = with_costs.where("gains")
        if items_needed == min_overlap - 1:
            frequent_items = replaced.select("item").distinct()
        else:
            final_itemsets.append(with_costs.where("gains is not true"))
        itemsets = materialize(
            extended.join(
                replaced.selectExpr("combination as parent").distinct(), "parent"
            )
        )
    final_itemsets += [itemsets] if "parent" in itemsets.columns else []
    return frequent_items, union_by_name(
        *[df.select("owner", "combination", "frequency") for df in final_itemsets]
    )


def _find_owner_pairs(members: DataFrame, key: str) -> DataFrame:
    """Self-join on `key` to return pairs of owners, with one row per shared value."""
    joined = join_in_blocks(
        _add_column_suffix(members, "a", "owner"),
        _add_column_suffix(members, "b", "owner"),
        [key],
    )
    return joined.where("owner_a < owner_b").select("owner_a", "owner_b")


def _find_short_set_candidates(
    sets: DataFrame, group_cols: Sequence[str], p: int, q: int
) -> DataFrame:
    """Find candidate pairs whose smaller set, a, is too short to reach similarity p / q unless it is a subset of b.

    In that case a equals b with an item or two removed, so it can be looked up by a hash of its items.
    Unlike prefix filtering, this stays selective when the vocabulary is so small that no item is rare.
    """
    max_dropped = (p + q - 1) // p
    subsets = [
        sets.where(f"(size - {max_dropped}) * {q - p} < {p + q}")
        .withColumn("items", transform("items", lambda item: xxhash64(item)))
        .selectExpr(
            "*",
            "size as kept",
            "reduce(items, 0L, (signature, item) -> signature ^ item) as signature",
        )
    ]
    drop_item_exprs = {
        "items": "slice(items, index + 2, size)",
        "kept": "kept - 1",
        "signature": "signature ^ item",
    }
    for _ in range(max_dropped):
        subsets.append(
            subsets[-1]
            .where(f"(kept - 1) * {q} >= size * {p}")
            .select("*", posexplode("items").alias("index", "item"))
            .withColumns(
                {column: F.expr(expr) for column, expr in drop_item_exprs.items()}
            )
            .drop("index", "item")
        )

    join_keys = [*group_cols, "signature"]
    is_short = f"kept * {q - p} < {p + q}"
    smaller = subsets[0].where(is_short).selectExpr(*join_keys, "owner as owner_a")
    larger = (
        union_by_name(*subsets)
        .where(is_short)
        .selectExpr(*join_keys, "owner as owner_b", "kept = size as whole")
    )
    frequencies = aggregate_for_skew_join(
        smaller, join_keys, count("*").alias("frequency")
    )
    return (
        join_in_blocks(
            smaller.join(frequencies, join_keys),
            larger.join(frequencies, join_keys),
            join_keys,
        )
        .where("not whole or owner_a < owner_b")
        .select("owner_a", "owner_b")
    )


def _find_long_set_candidates(
    sets: DataFrame, group_cols: Sequence[str], p: int, q: int
) -> DataFrame:
    """Find the other candidate pairs: those that share a prefix item with enough items `remaining` to reach p / q."""
    join_keys = [*group_cols, "item"]
    members = (
        sets.where(f"size * {q - p} >= {p + q}")
        .withColumn("item", explode("items"))
        .drop("items")
    )
    frequency_window = Window.partitionBy("owner").orderBy(desc("frequency"), "item")
    prefixes = (
        with_group_size(members, join_keys, "frequency")
        .where("frequency > 1")
        .withColumn("remaining", row_number().over(frequency_window))
        .where(f"remaining * {q} >= size * {p}")
    )

    # Side a is the smaller set of a pair, for which a shorter prefix is enough.
    smaller = _add_column_suffix(
        prefixes.where(f"remaining * {p + q} >= size * {2 * p}"),
        "a",
        "owner",
        "size",
        "remaining",
    )
    larger = _add_column_suffix(prefixes, "b", "owner", "size", "remaining")
    return (
        join_in_blocks(smaller, larger, join_keys)
        .where("size_a < size_b or (size_a = size_b and owner_a < owner_b)")
        .where(f"least(remaining_a, remaining_b) * {p + q} >= (size_a + size_b) * {p}")
        .select("owner_a", "owner_b")
    )


def _add_column_suffix(df: DataFrame, suffix: str, *columns: str) -> DataFrame:
    return df.withColumnsRenamed({column: f"{column}_{suffix}" for column in columns})


def join_in_blocks(
    left: DataFrame, right: DataFrame, key: Sequence[str], deal_by: str = "owner_a"
) -> DataFrame:
    """Join on `key`, salting each hot key into blocks so that its matches are spread over many tasks.

    Adaptive query execution would not detect this skew: the key's input is small and only its output is large.
    Both sides must carry the key's `frequency` in `left`, whose rows are assigned to blocks by hashing `deal_by`.
    """
    num_blocks = ceil(col("frequency") / SETS_PER_BLOCK)
    salted_left = left.withColumn("block", pmod(xxhash64(deal_by), num_blocks)).drop(
        "frequency"
    )
    replicated_right = right.withColumn(
        "block", explode(sequence(lit(0), num_blocks - 1))
    ).drop("frequency")
    return salted_left.join(replicated_right, [*key, "block"])
