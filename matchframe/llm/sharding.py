"""Shard assignment by rendezvous hashing.

Every record draws one exponential "arrival time" per shard from a hash of its
key and the shard's id, scaled by the shard's weight, and goes to the shard
that arrives first. The draw of one shard never depends on the others, so a
shard that is added takes records only into itself, and one that is removed
spreads only its own records.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchframe.sources.staging import stage

HASH_BITS = 53  # what a double holds exactly


def equal_shards(count: int) -> dict[int, float]:
    """Shards 0 to count-1, all of weight 1."""
    return dict.fromkeys(range(count), 1.0)


def rendezvous_shard(keys: Sequence[Column], shards: Mapping[int, float]) -> Column:
    """The id of the shard that wins a record with these keys.

    ``shards`` maps shard ids to positive weights; a shard gets records in
    proportion to its weight. Null keys hash like any other value, so records
    with equal keys always share a shard.
    """
    if not shards or any(weight <= 0 for weight in shards.values()):
        raise ValueError("shards need at least one entry, and positive weights")
    entries = F.array(*[F.struct(F.lit(int(shard)).alias("shard"), F.lit(float(weight)).alias("weight"))
                        for shard, weight in sorted(shards.items())])
    nulls = [key.isNull() for key in keys]

    def arrival(entry: Column) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(entry["shard"], *keys, *nulls), 64 - HASH_BITS)
        uniform = (bits.cast("double") + F.lit(0.5)) / F.lit(float(1 << HASH_BITS))
        return F.struct((-F.ln(uniform) / entry["weight"]).alias("time"), entry["shard"].alias("shard"))

    return F.array_min(F.transform(entries, arrival))["shard"]


def assign_shards(records: DataFrame, keys: Sequence[str], shards: Mapping[int, float],
                  column: str = "shard") -> DataFrame:
    """Add the shard of each record, without moving any row.

    Repeated rows and rows that share a key get the same shard; an empty table
    stays empty; a column already called ``column`` is replaced.
    """
    return records.withColumn(column, rendezvous_shard([F.col(key) for key in keys], shards))


def number_slots(sharded: DataFrame, shard: str = "shard", column: str = "slot") -> DataFrame:
    """Number the rows of every shard from 0 without a gap.

    The rows are written once, so that each has a fixed place: the part that
    wrote it and its position there. They are ranked within (shard, part), a
    group no larger than one input split however large the shard or frequent
    the key, and the sizes of the earlier parts are added. A column already
    called ``column`` is replaced.
    """
    placed = stage(sharded.drop(column).select(
        F.struct("*").alias("record"), F.col(shard).alias("shard"),
        F.monotonically_increasing_id().alias("place")), "shard-slots")
    placed = placed.withColumn("part", F.shiftright("place", 33))
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy("shard", "part").agg(F.count("*").alias("rows"))
              .select("shard", "part", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("start")))
    rank = F.row_number().over(Window.partitionBy("shard", "part").orderBy("place")) - 1
    return (placed.withColumn("rank", rank).join(starts, ["shard", "part"])
            .select("record.*", (F.col("start") + F.col("rank")).alias(column)))
