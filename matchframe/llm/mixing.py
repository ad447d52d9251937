"""Mixing sources to target weights.

Every source's documents are put in a random order, which makes a line as long
as its words. A target longer than the line runs through it again, so documents
repeat. The line is measured in blocks of words. A splitting tree hands each
source's blocks to the output shards: every node halves its shards and draws
the left half's share of each source from the multivariate hypergeometric
distribution, so the shards are composed as if all blocks had been shuffled
together, and yet each source's total is exact. A shard then owns disjoint
stretches of the permuted lines.

Only sums are shuffled. Each stretch is turned into a range of the random
numbers that order the documents, so a document finds its shards by itself,
with a small table of ranges per source beside it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchframe.sources.staging import stage

# A document's ticket: a random number below 2^TICKET_BITS that orders its source.
TICKET_BITS = 62
# Tickets are summed in 2^BUCKET_BITS equal ranges before any is looked at singly.
BUCKET_BITS = 12
# The mean number of blocks in a shard.
SHARD_BLOCKS = 1024
# Draws further from the mean than this many standard deviations never occur.
TAIL = 12


def ticket(keys: list[str], seed: int) -> Column:
    """The random number of a row: equal rows draw equal ones, on every run."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 64 - TICKET_BITS)


def source_targets(totals: DataFrame, cap: float) -> DataFrame:
    """Add ``target`` to rows of ``source, weight, source_size``.

    The sources share the total size by weight. None gets more than ``cap``
    times its own size; what is over is shared again by weight, until no source
    is above. That is the level at which the shares, cut off at the caps, add up
    to the total, and it is the highest level that any set of cut-off sources
    taken in the order of cap per weight leaves for the others.
    """
    limit, everything = F.lit(cap) * F.col("source_size"), Window.partitionBy()
    upto = Window.orderBy(F.col("limit") / F.col("weight"), "source").rowsBetween(Window.unboundedPreceding, 0)
    limited = totals.withColumn("limit", limit.cast("double"))
    total, weights = F.sum("source_size").over(everything), F.sum("weight").over(everything)
    rest = limited.select("*", total.alias("total"), weights.alias("weights"),
                          F.sum("limit").over(upto).alias("cut"), F.sum("weight").over(upto).alias("cut_weight"))
    level = F.when(F.col("weights") - F.col("cut_weight") > 1e-9 * F.col("weights"),
                   (F.col("total") - F.col("cut")) / (F.col("weights") - F.col("cut_weight")))
    levels = rest.withColumn("level", F.greatest(F.max(level).over(everything), F.col("total") / F.col("weights")))
    target = F.least("limit", F.col("level") * F.col("weight"))
    return levels.select(*totals.columns, target.alias("target"))


def _let(value: Column, then) -> Column:
    """``then(value)``, with ``value`` written and computed once."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def _log_factorial(n: Column) -> Column:
    """ln n! by Stirling's series, taken at n + 8 to be exact for small n."""
    def series(m: Column) -> Column:
        above = m
        for i in range(1, 8):
            above = above * (m - i)
        return m * F.ln(m) - m + 0.5 * F.ln(2 * math.pi * m) + 1 / (12 * m) - 1 / (360 * m * m * m) - F.ln(above)

    return _let(n.cast("double") + 8, series)


def hypergeometric(good: Column, pool: Column, draws: Column, uniform: Column) -> Column:
    """How many of ``good`` items are among ``draws`` from a ``pool``: the value
    at which the cumulative distribution reaches ``uniform``."""
    share = good / F.greatest(pool, F.lit(1))
    spread = F.sqrt(draws * share * (1 - share)) * TAIL + TAIL
    least = F.greatest(F.lit(0), draws + good - pool, F.floor(draws * share - spread)).cast("long")
    most = F.least(good, draws, F.ceil(draws * share + spread)).cast("long")

    def log_mass(k: Column) -> Column:
        return -(_log_factorial(k) + _log_factorial(good - k) + _log_factorial(draws - k)
                 + _log_factorial(pool - good - draws + k))

    def pick(masses: Column) -> Column:
        total = F.aggregate(masses, F.lit(0.0), lambda done, mass: done + mass)
        start = F.struct((total * uniform).alias("left"), F.lit(0).cast("long").alias("steps"))
        return F.aggregate(masses, start, lambda at, mass: F.struct(
            F.when(at["left"] > mass, at["left"] - mass).otherwise(-1.0).alias("left"),
            (at["steps"] + (at["left"] > mass).cast("long")).alias("steps")))["steps"]

    logs = F.transform(F.sequence(least, most), log_mass)
    steps = _let(logs, lambda logs: _let(F.array_max(logs), lambda top: _let(
        F.transform(logs, lambda log: F.exp(log - top)), pick)))
    return F.least(least + steps, most)


def split_blocks(sources: DataFrame, shards: int, seed: int) -> DataFrame:
    """``position, shard, blocks`` from one row per source of ``position`` (0, 1,
    ...) and ``blocks``: the splitting tree. Shards get equally many blocks, at
    most one apart per level of the tree."""
    ordered = F.array_sort(F.collect_list(F.struct("position", "blocks")))
    nodes = sources.agg(F.transform(ordered, lambda s: s["blocks"]).alias("blocks")).select(
        F.lit(0).alias("shard"), F.lit(shards).alias("width"), "blocks")
    for _ in range(max(shards - 1, 0).bit_length()):
        half = F.floor(F.col("width") / 2).cast("int")
        pool = F.aggregate("blocks", F.lit(0).cast("long"), lambda done, n: done + n)
        start = F.struct(pool.alias("pool"), F.floor(pool * half / F.col("width")).alias("draws"),
                         F.array().cast("array<bigint>").alias("taken"))

        def draw(node: Column, good: Column) -> Column:
            bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "shard", "width", F.size(node["taken"])), 11)
            count = hypergeometric(good, node["pool"], node["draws"], (bits + 0.5) / float(1 << 53))
            return _let(count, lambda n: F.struct(
                (node["pool"] - good).alias("pool"), (node["draws"] - n).alias("draws"),
                F.concat(node["taken"], F.array(n)).alias("taken")))

        left = nodes.withColumn("left", F.aggregate("blocks", start, draw)["taken"])
        right = F.zip_with("blocks", "left", lambda all_, taken: all_ - taken)
        children = F.array(
            F.struct(F.col("shard"), half.alias("width"), F.col("left").alias("blocks")),
            F.struct((F.col("shard") + half).alias("shard"), (F.col("width") - half).alias("width"), right.alias("blocks")))
        nodes = left.select(F.inline(children)).filter("width > 0")
    return nodes.select("shard", F.posexplode("blocks").alias("position", "blocks"))


def plan_mixture(documents: DataFrame, weights: DataFrame, shards: int = 16, cap: int = 3, seed: int = 0) -> DataFrame:
    """Which documents each shard gets, as one row per source.

    ``documents`` has ``source``, ``size`` and ``ticket``; ``weights`` has one row
    per ``source`` (null included) and a positive ``weight``. Returns ``source,
    source_size, target`` and ``ranges``: tickets ``first`` to ``last``
    (exclusive) that go to a ``shard``, a range for every pass over the source.

    A document is taken where the middle of its words lies on the line, so a
    source's total is off its target by half a document at most. Sources of size
    0, and an empty table, have a target of 0 and no ranges.
    """
    shift, last_ticket = TICKET_BITS - BUCKET_BITS, 1 << TICKET_BITS
    bucketed = documents.select("source", "size", "ticket", F.shiftright("ticket", shift).alias("bucket"))
    buckets = stage(bucketed.groupBy("source", "bucket").agg(F.sum("size").alias("words")), "mixture-buckets")
    totals = buckets.groupBy("source").agg(F.sum("words").alias("source_size"))
    totals = totals.join(weights.withColumnRenamed("source", "weighed"), F.col("source").eqNullSafe(F.col("weighed")))
    targets = source_targets(totals.select("source", F.col("weight").cast("double").alias("weight"), "source_size"), cap)
    unit = F.greatest(F.lit(1.0), F.sum("target").over(Window.partitionBy()) / (shards * SHARD_BLOCKS))
    sources = stage(targets.select(
        (F.row_number().over(Window.orderBy("source")) - 1).alias("position"), "source", "source_size", "target",
        unit.alias("unit"), F.ceil(F.col("target") / unit).alias("blocks")), "mixture-sources")

    # Each shard's stretch of each source's line, cut where a new pass begins.
    upto = Window.partitionBy("position").orderBy("shard").rowsBetween(Window.unboundedPreceding, 0)
    owned = split_blocks(sources, shards, seed).filter("blocks > 0").select(
        "position", "shard", "blocks", F.sum("blocks").over(upto).alias("upto"))
    owned = owned.join(sources.drop("blocks"), "position").select(
        "source", "source_size", "shard", ((F.col("upto") - F.col("blocks")) * F.col("unit")).alias("begin"),
        F.least(F.col("upto") * F.col("unit"), F.col("target")).alias("end"))
    passes = owned.select("*", F.explode(F.sequence(F.lit(0), F.lit(cap - 1))).alias("pass"))
    start = F.col("pass") * F.col("source_size")
    stretches = passes.select(
        "source", "shard", "pass", F.greatest(F.col("begin") - start, F.lit(0.0)).alias("begin"),
        F.least(F.col("end") - start, F.col("source_size").cast("double")).alias("end")).filter("begin < end")
    stretches = stage(stretches, "mixture-stretches")

    # The ticket at which a position on the line is reached.
    cuts = stretches.select("source", F.explode(F.array("begin", "end")).alias("cut")).distinct()
    upto = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
    lines = buckets.filter("words > 0").select("source", "bucket", F.sum("words").over(upto).alias("bucket_end"), "words")
    inside = lines.join(cuts, lines["source"].eqNullSafe(cuts["source"]) & (cuts["cut"] < lines["bucket_end"])
                        & (cuts["cut"] >= lines["bucket_end"] - lines["words"])).select(
        lines["source"], "bucket", "cut", (F.col("bucket_end") - F.col("words")).alias("bucket_begin"))
    inside = stage(inside, "mixture-cuts")
    near = bucketed.join(inside.select("source", "bucket").distinct().withColumnRenamed("source", "cut_source")
                         .withColumnRenamed("bucket", "cut_bucket"),
                         F.col("source").eqNullSafe(F.col("cut_source")) & (F.col("bucket") == F.col("cut_bucket")), "left_semi")
    units = near.groupBy("source", "bucket", "ticket").agg(F.sum("size").alias("words"))
    before = F.sum("words").over(Window.partitionBy("source", "bucket").orderBy("ticket")) - F.col("words") / 2
    units = units.select("source", "bucket", "ticket", before.alias("middle"))
    later = (inside["source"].eqNullSafe(units["source"]) & (inside["bucket"] == units["bucket"])
             & (units["middle"] + inside["bucket_begin"] >= inside["cut"]))
    reached = inside.join(units, later, "left").groupBy(inside["source"], inside["bucket"], "cut").agg(
        F.min("ticket").alias("ticket")).select(
        "source", "cut", F.coalesce("ticket", F.shiftleft(F.col("bucket") + 1, shift)).alias("ticket"))

    first, last = reached.alias("first"), reached.alias("last")
    ranges = stretches.alias("s").join(
        first, F.expr("s.source <=> first.source AND s.begin = first.cut"), "left").join(
        last, F.expr("s.source <=> last.source AND s.end = last.cut"), "left").select(
        "s.source", F.struct(
            "s.shard", F.when(F.col("s.begin") > 0, F.col("first.ticket")).otherwise(F.lit(0)).alias("first"),
            F.coalesce("last.ticket", F.lit(last_ticket)).alias("last")).alias("range"))
    ranges = ranges.groupBy("source").agg(F.collect_list("range").alias("ranges")).withColumnRenamed("source", "ranged")
    none = F.array().cast(ranges.schema["ranges"].dataType)
    return stage(sources.join(ranges, F.col("source").eqNullSafe(F.col("ranged")), "left").select(
        "source", "source_size", "target", F.coalesce("ranges", none).alias("ranges")), "mixture-plan")


def take_documents(documents: DataFrame, weights: DataFrame, size: Column, keys: list[str],
                   shards: int = 16, cap: int = 3, seed: int = 0) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies`` to each row of
    documents with a ``source``: the shards that get a copy of it, one entry per
    copy, none for a document that is left out.

    ``size`` measures a document (null counts as 0), ``keys`` order the sources at
    random. Rows with equal keys are taken or left together. Columns that carry
    the added names are replaced.
    """
    added = ["size", "source_size", "target", "copies"]
    measured = F.coalesce(size, F.lit(0)).cast("long")
    kept = [name for name in documents.columns if name.lower() not in added]
    numbered = documents.select(F.struct(*kept).alias("record"), "source", measured.alias("size"),
                                ticket(keys, seed).alias("ticket"))
    plan = plan_mixture(numbered.select("source", "size", "ticket"), weights, shards, cap, seed)
    plan = plan.withColumnRenamed("source", "planned")
    mine = F.filter("ranges", lambda r: (F.col("ticket") >= r["first"]) & (F.col("ticket") < r["last"]))
    return numbered.join(plan, F.col("source").eqNullSafe(F.col("planned")), "left").select(
        "record", "size", "source_size", "target", F.transform(mine, lambda r: r["shard"]).alias("copies")).select(
        "record.*", *added)


def draw_mixture(documents: DataFrame, weights: DataFrame, size: Column, keys: list[str], shards: int = 16,
                 cap: int = 3, seed: int = 0, pieces: int = 64) -> DataFrame:
    """The mixed documents themselves, a row per copy, with their columns.

    Each shard is dealt at random into ``pieces``, and every piece is shuffled by
    the task that writes it.
    """
    taken = take_documents(documents.withColumn("mix_record", F.struct("*")), weights, size, keys, shards, cap, seed)
    drawn = taken.select("mix_record", F.posexplode("copies").alias("copy", "shard"))
    order = F.xxhash64(F.lit(seed), F.lit("order"), "copy", *[F.col("mix_record")[key] for key in keys])
    drawn = drawn.withColumn("order", order).withColumn("piece", F.pmod("order", F.lit(pieces)))
    return drawn.repartition("shard", "piece").sortWithinPartitions("shard", "piece", "order").select(
        *[F.col("mix_record")[name].alias(name) for name in documents.columns])


def repeating_weights(documents: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """``source, weight`` for all sources in code point order, null last."""
    sources = documents.select("source").distinct()
    position = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return sources.select("source", F.element_at(F.array(*map(F.lit, weights)), position % len(weights) + 1).alias("weight"))
