"""Sharded cross join for work lists that need every combination, such as each query in each city."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, pmod, sequence


def sharded_cross_join(left: DataFrame, right: DataFrame, shard_by: str) -> DataFrame:
    """Return the Cartesian product of `left` and `right`.

    `left` is hash-partitioned into one shard per core, `right` is replicated to every shard, and the two
    are equi-joined on the shard. Neither side has to fit in memory, and the output, which is much larger
    than either input, is distributed evenly across tasks.
    """
    n_shards = left.sparkSession.sparkContext.defaultParallelism
    sharded = left.withColumn("shard", pmod(F.hash(shard_by), lit(n_shards)))
    replicated = right.withColumn("shard", explode(sequence(lit(0), lit(n_shards - 1))))
    sharded, replicated = (
        df.repartitionById(n_shards, "shard") for df in (sharded, replicated)
    )
    return sharded.join(replicated, "shard").drop("shard")
