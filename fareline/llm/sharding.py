"""Dealing documents into shards by jump consistent hashing: a key and the
number of shards decide, without a table of shards, and when a shard is added
only the documents that it takes move."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.llm.positions import with_positions


def jump_shard(key: Column, shards: int) -> Column:
    """The shard, 0 to ``shards`` - 1, of a key.

    A key starts in shard 0 and jumps to later shards; the last jump that stays
    below ``shards`` counts. From shard ``b`` it jumps to ``floor((b + 1) / u)``,
    where ``u`` is uniform in (0, 1] and a hash of the key and ``b`` alone.
    Null keys share one shard.
    """

    def jump(shard: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, shard), 33) + 1) / F.lit(float(2**31))
        return F.floor((shard + 1) / uniform)

    start = F.struct(F.lit(0).cast("long").alias("shard"), jump(F.lit(0).cast("long")).alias("next"))
    step = lambda at, shard: F.when(
        at["next"] == shard, F.struct(shard.alias("shard"), jump(shard).alias("next"))
    ).otherwise(at)
    later = F.array(*[F.lit(s).cast("long") for s in range(1, shards)]) if shards > 1 else F.array().cast("array<long>")
    return F.aggregate(later, start, step, lambda at: at["shard"].cast("int"))


def shard_documents(docs: DataFrame, shards: int, key: str = "doc_id") -> DataFrame:
    """The documents with their ``shard`` and ``slot``, their gapless number
    within it from 0, and ``grown_shard``, where they go with one shard more.

    Columns of these names are replaced; all others stay. Rows with equal keys
    share a shard and have slots of their own.
    """
    docs = docs.drop("shard", "slot", "grown_shard")
    dealt = docs.withColumn("shard", jump_shard(F.col(key), shards)).withColumn("grown_shard", jump_shard(F.col(key), shards + 1))
    return with_positions(dealt, "shard", [key], "slot")
