"""Compact surrogate keys for long string keys, so that rows can be shuffled and sorted without the strings."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnull, lit, struct, xxhash64

from rankshelf.session import run_concurrently
from rankshelf.sources.scratch import materialize

NUM_HASH_SEEDS = 3


@dataclass(frozen=True)
class KeyCodes:
    """A table's distinct `keys`, a collision-free surrogate key expression (`code`), and its column `name`."""

    keys: DataFrame
    code: Column
    name: str

    @classmethod
    def of(cls, df: DataFrame, key_cols: Sequence[str], name: str) -> "KeyCodes":
        """Build surrogate keys for `key_cols`, whose values may repeat across partitions. Null is a regular value.

        Every input split of a history table contains mostly the same keys. A plain `distinct` would shuffle their
        strings once per split, which grows quadratically with table size. Coalescing to one task per core shuffles
        each key at most once per core, and only as the codes of its two halves. The halves, such as the products and
        shelves of placements, have far lower cardinality than the full key. Their strings are joined back once per key.
        """
        spark = df.sparkSession
        midpoint = (len(key_cols) + 1) // 2
        df = df.select(*key_cols).coalesce(spark.sparkContext.defaultParallelism)
        if len(key_cols) == 1:
            return cls.of_list(df, name)
        halves = {
            f"{name}_head": key_cols[:midpoint],
            f"{name}_tail": key_cols[midpoint:],
        }
        head_codes, tail_codes = run_concurrently(
            spark,
            [partial(cls.of_list, df.select(*halves[half]), half) for half in halves],
        )
        code_pairs = head_codes.encode(tail_codes.encode(df)).distinct()
        return cls._of_distinct(head_codes.decode(tail_codes.decode(code_pairs)), name)

    @classmethod
    def of_list(cls, keys: DataFrame, name: str) -> "KeyCodes":
        """Build surrogate keys for `keys` that are few or rarely duplicated, so shuffling the strings is acceptable."""
        return cls._of_distinct(keys.distinct(), name)

    @classmethod
    def _of_distinct(cls, keys: DataFrame, name: str) -> "KeyCodes":
        """Build surrogate keys from a 64-bit hash, so that rows can be encoded without a join.

        The hash is used only after it passes a collision check. If every seed produces a collision, fall back
        to a struct of the original key columns.
        """
        keys, key_cols = materialize(keys), keys.columns
        for seed in range(NUM_HASH_SEEDS):
            code = _hash(key_cols, seed)
            if keys.groupBy(code).count().where("count > 1").isEmpty():
                return cls(keys, code, name)
        return cls(keys, struct(*key_cols), name)

    def encode(self, df: DataFrame) -> DataFrame:
        """Replace the key columns with the surrogate key. Every key in `df` must be present in `keys`."""
        return df.withColumn(self.name, self.code).drop(*self.keys.columns)

    def decode(self, df: DataFrame) -> DataFrame:
        """Replace the surrogate key with the original key columns, placed first."""
        return df.join(self.listed(), self.name).select(
            *self.keys.columns, *df.drop(self.name).columns
        )

    def listed(self) -> DataFrame:
        """Return the lookup table of original and surrogate keys."""
        return self.keys.withColumn(self.name, self.code)


def _hash(key_cols: Sequence[str], seed: int) -> Column:
    # Spark's hash functions skip nulls, so (null, "a") and ("a", null) would collide without the null flags.
    return xxhash64(lit(seed), *key_cols, *map(isnull, key_cols))
