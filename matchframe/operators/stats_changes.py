"""How every player's statistics changed from one nightly load to the next.

The statistics are not built once a night. A match, a title's surface or a
head-to-head gets the nights ``since``..``until`` (not included) in which it
holds, and one pass aggregates what holds in each night of a change. The cost
grows with the matches and the logarithm of the nights.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchframe.functions import keys
from matchframe.operators import clean
from matchframe.operators.features import with_target
from matchframe.operators.stats import with_favorite
from matchframe.sources.staging import stage

STATS = ["total_wins", "nemesis", "favorite_surface"]


def _blocks(bits: int) -> Column:
    """The nights since..until as aligned blocks of 1, 2, 4, ... nights, at most two
    of each size. Block n is made of the blocks 2n and 2n + 1."""
    blocks = []
    for level in range(bits + 1):
        first = F.shiftright(F.col("since") + ((1 << level) - 1), level)
        end = F.shiftright(F.col("until"), level)
        start = 1 << (bits - level)
        blocks += [F.when((first < end) & (first % 2 == 1), first + start), F.when((first < end) & (end % 2 == 1), end + (start - 1))]
    return F.array_compact(F.array(*blocks))


# How an aggregate of some facts and that of others make the aggregate of both.
_BOTH = {F.sum: lambda one, other: F.coalesce(one + other, one, other), F.min: F.least, F.max: F.greatest}


def states_by_night(facts: DataFrame, by: list[str], bits: int, **aggregates) -> DataFrame:
    """For each key and each night in which one of its facts begins or ends: the
    aggregates (column and function, such as ``wins=F.sum``) of the facts that hold
    from then on. They hold for the nights ``since``..``until``. Without any fact
    all aggregates are null. There are fewer than 2 ** ``bits`` nights.

    Most facts hold to the end, so a running aggregate counts them. Only those that
    end before are cut into blocks of nights."""
    values = [function(name).alias(name) for name, function in aggregates.items()]
    lasts = F.col("until") >= (1 << bits)
    begun = F.struct("since", *[F.when(lasts, F.col(name)).alias(name) for name in aggregates])
    ended = F.struct(F.col("until").alias("since"), *[F.when(F.lit(False), F.col(name)).alias(name) for name in aggregates])
    nights = facts.select(*by, F.inline(F.when(lasts, F.array(begun)).otherwise(F.array(begun, ended)))).groupBy(*by, "since").agg(*values)
    in_order = Window.partitionBy(*by).orderBy("since")
    lasting = nights.select(*by, "since", F.lead("since", 1, 1 << bits).over(in_order).alias("until"),
                            *[function(name).over(in_order).alias(name) for name, function in aggregates.items()])

    passing = facts.filter(~lasts)
    parts = passing.withColumn("block", F.explode(_blocks(bits))).groupBy(*by, "block").agg(*values)
    around = F.array(*[F.shiftright(F.col("since") + (1 << bits), level) for level in range(bits + 1)])
    passed = (nights.select(*by, "since").join(passing.select(*by).distinct(), by, "left_semi").withColumn("block", F.explode(around))
              .join(parts, [*by, "block"]).groupBy(*by, "since").agg(*[function(name).alias(f"passing_{name}") for name, function in aggregates.items()]))
    return lasting.join(passed, [*by, "since"], "left").select(*by, "since", "until", *[
        _BOTH[function](F.col(name), F.col(f"passing_{name}")).alias(name) for name, function in aggregates.items()])


def _nights(runs: DataFrame) -> DataFrame:
    """Runs numbered from 0, each with the last seq that is loaded after it."""
    in_order = Window.orderBy("run_id")
    nothing = F.lit(-(1 << 63)).cast("long")
    return runs.select("run_id", (F.row_number().over(in_order) - 1).alias("night"),
                       F.coalesce(F.max("last_seq").over(in_order), nothing).alias("last_seq"))


def _loading_night(bits: int) -> Column:
    """How many of the ascending ``limits`` are below ``seq``, by binary search."""
    steps = F.array(*[F.lit(1 << bit) for bit in reversed(range(bits))])
    return F.reduce(steps, F.lit(0), lambda found, step: F.when(
        F.get("limits", found + step - 1) < F.col("seq"), found + step).otherwise(found))


def _surfaces_by_night(rows: DataFrame, lookup: DataFrame, bits: int, cutoff: int) -> DataFrame:
    """``event_id, surface_id, since, until`` of the titles in the clean history. A
    title enters it with its first match of a recent season, and leaves it with an
    incomplete date if it has no year. Its event can change as new names appear."""
    yearless = keys.title_year(F.col("event_id")).isNull() & ~keys.is_complete_date(F.col("match_date"))
    titles = stage(rows.groupBy("event_id").agg(
        F.min(F.when(keys.match_year(F.col("match_date")) >= cutoff, F.col("night"))).alias("since"),
        F.coalesce(F.min(F.when(yearless, F.col("night"))), F.lit(1 << bits)).alias("until")).filter("since < until"), "titles-by-night")
    # A title that names an event has a year, so its name stays.
    names = (titles.select(keys.event_name(F.col("event_id")).alias("event_name"), "since").filter("event_name IS NOT NULL")
             .groupBy("event_name").agg(F.min("since").alias("named_since")))
    named = (clean.matching_names(titles, names.select("event_name")).join(names, "event_name").join(titles, "event_id")
             .select("event_id", F.struct(F.length("event_name").alias("length"), "event_name").alias("named"),
                     F.greatest("since", "named_since").alias("since"), "until").filter("since < until"))
    facts = titles.withColumn("kept", F.lit(1)).unionByName(named, allowMissingColumns=True)
    events = states_by_night(facts, ["event_id"], bits, kept=F.sum, named=F.max).filter("kept IS NOT NULL")
    surfaces = clean.surface_dimension(lookup)
    return (events.withColumn("event_name", F.col("named.event_name")).join(surfaces, "event_name", "left")
            .select("event_id", keys.surface_id(F.col("court_surface")).alias("surface_id"), "since", "until"))


def _seats(matches: DataFrame) -> DataFrame:
    """Both players' view of each match: what it adds to their statistics."""
    home = F.struct(F.lit(1).alias("side"), F.col("player1").alias("player"), F.col("player2").alias("opponent"),
                    F.col("target").alias("won"), F.col("target").alias("head_to_head"))
    away = F.struct(F.lit(2).alias("side"), F.col("player2").alias("player"), F.col("player1").alias("opponent"),
                    (1 - F.col("target")).alias("won"), (-F.col("target")).alias("head_to_head"))
    listed = F.col("surface_id").isNotNull()
    return matches.select("seq", "surface_id", "since", "until", F.inline(F.array(home, away))).select(
        "player", "opponent", "since", "until", "head_to_head", F.lit(1).alias("matches"), F.col("won").alias("all_wins"),
        listed.cast("int").alias("listed"),
        *[F.when(listed & (F.col("side") == side), F.col("seq")).alias(f"first{side}") for side in (1, 2)],
        *[F.when(F.col("surface_id") == surface, F.col("won")).otherwise(0).alias(f"wins{surface}") for surface in (1, 2, 3)])


def _rivals(seats: DataFrame, bits: int) -> DataFrame:
    """``player, rival, since, until``: how each opponent ranks as the nemesis, the
    smallest first."""
    pairs = states_by_night(seats, ["player", "opponent"], bits, head_to_head=F.sum, first1=F.min, first2=F.min)
    ranks = [F.when(F.col(f"first{side}").isNotNull(), F.struct(
        (-score).alias("score"), F.lit(side).alias("side"), F.col(f"first{side}").alias("seq"), "opponent"))
        for side, score in ((1, F.col("head_to_head")), (2, F.abs("head_to_head")))]
    return pairs.select("player", F.least(*ranks).alias("rival"), "since", "until").filter("rival IS NOT NULL")


def changes_by_run(history: DataFrame, lookup: DataFrame, runs: DataFrame, cutoff: int = clean.DEFAULT_MIN_YEAR) -> DataFrame:
    """``run_id, player, change`` and the statistics after the run, for each player
    whose statistics the run changed: ``new``, ``changed`` or ``removed`` (then all
    null).

    ``runs`` has ``run_id`` and ``last_seq``. A run loads the matches up to the
    greatest last seq so far; one without a last seq of its own adds none. ``history``
    is the whole match table: a first copy is the first one in every night.
    """
    nights = stage(_nights(runs), "nights")
    count = nights.count()
    bits = count.bit_length()
    limits = nights.agg(F.array_sort(F.collect_list("last_seq"))).scalar()
    rows = stage(clean.complete_match_date(history).withColumn("limits", limits).withColumn("night", _loading_night(bits))
                 .filter(F.col("night") < count).drop("limits"), "matches-by-night")
    surfaces = _surfaces_by_night(rows, lookup, bits, cutoff)
    matches = (clean.filter_min_year(rows, cutoff).join(surfaces, "event_id")
               .withColumn("since", F.greatest("since", "night")).filter("since < until"))
    seats = stage(_seats(with_target(matches)), "seats-by-night")
    facts = stage(seats.drop("opponent", "head_to_head", "first1", "first2").unionByName(
        _rivals(seats, bits), allowMissingColumns=True), "facts-by-night")
    sums = ["matches", "all_wins", "listed", "wins1", "wins2", "wins3"]
    states = with_favorite(states_by_night(facts, ["player"], bits, rival=F.min, **dict.fromkeys(sums, F.sum)))
    now = F.when(F.col("matches") > 0, F.struct(
        F.when(F.col("listed") > 0, F.col("all_wins")).alias("total_wins"), F.col("rival.opponent").alias("nemesis"),
        keys.surface_name(F.col("fav_surface_id")).alias("favorite_surface")))
    states = states.select("player", F.col("since").alias("night"), now.alias("now")).withColumn(
        "before", F.lag("now").over(Window.partitionBy("player").orderBy("night")))
    return _name_changes(states).join(nights, "night").select("run_id", "player", "change", *STATS)


def _name_changes(states: DataFrame) -> DataFrame:
    """Rows whose statistics ``now`` differ from those ``before``, null if there were none."""
    change = (F.when(F.col("before").isNull(), "new").when(F.col("now").isNull(), "removed").otherwise("changed"))
    return states.filter(~F.col("now").eqNullSafe(F.col("before"))).withColumn("change", change).select("*", "now.*")


def state_after(changes: DataFrame) -> DataFrame:
    """``player`` and statistics after all ``changes``, as ``player_stats`` gives them."""
    last = changes.groupBy("player").agg(F.max_by(F.struct("change", *STATS), "run_id").alias("last"))
    return last.filter("last.change != 'removed'").select("player", *[f"last.{name}" for name in STATS])


def changes_of_load(stored: DataFrame, stats: DataFrame, run_id: int) -> DataFrame:
    """The changes of one more run, from the state stored after the last one and the
    ``player_stats`` after this one."""
    before, now = (df.select("player", F.struct(*STATS).alias(name)) for df, name in ((stored, "before"), (stats, "now")))
    return _name_changes(before.join(now, "player", "full_outer")).select(F.lit(run_id).cast("long").alias("run_id"), "player", "change", *STATS)
