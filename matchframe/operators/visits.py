"""What visitors do: searches before requests, requests during outages, players
looked up together, and clients that come back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchframe.operators.requests import STATS, distinct_lines, normalise_name
from matchframe.operators.search import suggestions_per_term

# Failures of a path at most so far apart belong together; so many are an outage.
OUTAGE_GAP_MINUTES = 5
OUTAGE_FAILURES = 3
# Players are listed with others that so many browsers looked up as well.
LEAST_BROWSERS = 3
PARTNERS = 5
# A client returns when it comes back within so many days.
RETURN_DAYS = 7
# Sketches keep 2^16 clients: a relative error of 0.4 % for one day.
SKETCH_BITS = 16

MICROS = 1_000_000
HOUR = 3600 * MICROS


def last_search_before(requests: DataFrame, searches: DataFrame) -> DataFrame:
    """Add ``search``, the browser's last search (``typed_at, search_id, term``) not
    after ``received_at``, or null.

    Both tables are merged in order of time, hour by hour for each browser, so a
    busy browser is spread over many tasks; the last search of an earlier hour is
    carried over.
    """
    search = F.struct("typed_at", "search_id", "term")
    hour = lambda time: F.date_trunc("hour", time).alias("hour")
    typed = searches.select("browser_id", hour("typed_at"), F.col("typed_at").alias("at"), F.lit(0).alias("kind"), search.alias("search"))
    asked = requests.select("browser_id", hour("received_at"), F.col("received_at").alias("at"), F.lit(1).alias("kind"),
                            F.struct(*requests.columns).alias("request"))
    both = typed.unionByName(asked, allowMissingColumns=True)
    hours = both.groupBy("browser_id", "hour").agg(F.max("search").alias("latest"))
    earlier = Window.partitionBy("browser_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.select("browser_id", "hour", F.last("latest", ignorenulls=True).over(earlier).alias("carried"))
    in_order = Window.partitionBy("browser_id", "hour").orderBy("at", "kind", "search.search_id").rowsBetween(Window.unboundedPreceding, 0)
    merged = both.withColumn("search", F.last("search", ignorenulls=True).over(in_order)).filter("kind = 1")
    return merged.join(carried, ["browser_id", "hour"]).select("request.*", F.coalesce("search", "carried").alias("search"))


def requests_after_search(parsed: DataFrame, searches: DataFrame, players: DataFrame) -> DataFrame:
    """``request_id, search_id, typed_at, term, suggested_rank`` for every
    player-stats request of a browser: its last search before, and the first rank
    at which that search suggested the requested player."""
    asked = parsed.filter((F.col("endpoint") == STATS) & F.col("browser_id").isNotNull()).select(
        "request_id", "browser_id", "received_at", normalise_name(F.col("player")).alias("name"))
    found = last_search_before(asked, searches).select("request_id", "name", "search.search_id", "search.typed_at", "search.term")
    ranks = suggestions_per_term(searches.select("term"), players).groupBy("term", normalise_name(F.col("player")).alias("name")).agg(
        F.min("rank").alias("suggested_rank"))
    return found.join(ranks, ["term", "name"], "left").select("request_id", "search_id", "typed_at", "term", "suggested_rank")


def _failed() -> Column:
    return F.col("status").isNull() | (F.col("status") >= 500)


def find_outages(lines: DataFrame) -> DataFrame:
    """``path, outage_start, outage_end`` in microseconds: three or more failures of
    a path, none more than five minutes after the one before.

    Failures are first counted by five-minute slots, within which all belong
    together, so even a path that fails all the time is a short list of slots.
    """
    gap = OUTAGE_GAP_MINUTES * 60 * MICROS
    at = F.unix_micros("received_at")
    slots = lines.filter(_failed()).groupBy("path", F.floor(at / gap).alias("slot")).agg(
        F.min(at).alias("first"), F.max(at).alias("last"), F.count("*").alias("failures"))
    in_order = Window.partitionBy("path").orderBy("slot")
    starts = F.coalesce(F.col("first") - F.lag("last").over(in_order) > gap, F.lit(True))
    numbered = slots.withColumn("starts", starts.cast("int")).withColumn("outage", F.sum("starts").over(in_order))
    return numbered.groupBy("path", "outage").agg(
        F.min("first").alias("outage_start"), F.max("last").alias("outage_end"), F.sum("failures").alias("failures")).filter(
        F.col("failures") >= OUTAGE_FAILURES).select("path", "outage_start", "outage_end")


def requests_in_outages(api: DataFrame) -> DataFrame:
    """``request_id, outage_start, outage_end, path, client_ip, failed``: every
    request that was in progress during an outage of its path.

    Requests and outages meet in the hours that both touch, and count in the first
    of these. Repeated lines count once; a null or negative duration is none.
    """
    lines = distinct_lines(api.select("request_id", "path", "client_ip", "received_at", "status", "duration_ms"))
    outages = find_outages(lines)
    # No outage ends after the last failure, so no request needs to be followed any further.
    last = (api.filter(_failed()).agg(F.max(F.unix_micros("received_at"))).first()[0]) or 0
    begin = F.unix_micros("received_at")
    # A duration of more than 100 years is cut there, to keep the sum within a long.
    length = F.least(F.greatest(F.coalesce("duration_ms", F.lit(0)), F.lit(0)), F.lit(100 * 366 * 86_400_000)) * 1000
    running = lines.select("request_id", "path", "client_ip", _failed().alias("failed"), begin.alias("begin"), (begin + length).alias("end"))

    def hours(first: Column, final: Column) -> Column:
        return F.explode(F.sequence(F.floor(first / HOUR), F.greatest(F.floor(first / HOUR), F.floor(final / HOUR)))).alias("hour")

    running = running.select("*", hours(F.col("begin"), F.least("end", F.lit(last))))
    outages = outages.select("*", hours(F.col("outage_start"), F.col("outage_end")))
    hit = running.join(outages, ["path", "hour"]).filter(
        (F.col("begin") <= F.col("outage_end")) & (F.col("end") >= F.col("outage_start"))
        & (F.col("hour") == F.floor(F.greatest("begin", "outage_start") / HOUR)))
    return hit.select("request_id", F.timestamp_micros("outage_start").alias("outage_start"),
                      F.timestamp_micros("outage_end").alias("outage_end"), "path", "client_ip", "failed")


def players_searched_together(lookups: DataFrame) -> DataFrame:
    """``player_id, rank, other_id, browsers, share`` from ``browser_id, player_id``:
    for each player the five others that most of the same browsers look up.

    A browser counts once per player, so it can't give more pairs than there are
    pairs of players; browsers that look up the same players are paired once.
    """
    groups = lookups.dropna().groupBy("browser_id").agg(F.sort_array(F.collect_set("player_id")).alias("players"))
    groups = groups.groupBy("players").agg(F.count("*").alias("browsers"))
    seen = groups.select(F.explode("players").alias("id"), "browsers").groupBy("id").agg(F.sum("browsers").alias("seen"))
    ones = groups.select("players", "browsers", F.posexplode("players").alias("place", "one"))
    pairs = ones.select("one", "browsers", F.explode(F.slice("players", F.col("place") + 2, F.size("players"))).alias("other"))
    pairs = pairs.groupBy("one", "other").agg(F.sum("browsers").alias("browsers")).filter(F.col("browsers") >= LEAST_BROWSERS)
    either = pairs.select("browsers", F.inline(F.array(
        F.struct(F.col("one").alias("player_id"), F.col("other").alias("other_id")),
        F.struct(F.col("other").alias("player_id"), F.col("one").alias("other_id")))))
    of = lambda name: seen.select(F.col("id").alias(name), F.col("seen").alias(f"{name}_seen"))
    either = either.join(of("player_id"), "player_id").join(of("other_id"), "other_id").withColumn(
        "share", F.col("browsers") / (F.col("player_id_seen") + F.col("other_id_seen") - F.col("browsers")))
    rank = F.row_number().over(Window.partitionBy("player_id").orderBy(F.desc("share"), F.desc("browsers"), "other_id"))
    return either.withColumn("rank", rank).filter(F.col("rank") <= PARTNERS).select("player_id", "rank", "other_id", "browsers", "share")


def summarise_clients(api: DataFrame) -> DataFrame:
    """``day, clients``: a sketch of the distinct clients of each day. Sketches of
    the same day from several batches can be stored side by side."""
    return api.groupBy(F.to_date("received_at").alias("day")).agg(F.theta_sketch_agg("client_ip", SKETCH_BITS).alias("clients"))


def returning_clients(summaries: DataFrame) -> DataFrame:
    """``day, clients, returning`` from stored summaries alone: the day's distinct
    clients, and those of them that have a line on one of the next seven days."""
    days = summaries.groupBy("day").agg(F.theta_union_agg("clients", SKETCH_BITS).alias("clients"))
    back = F.explode(F.sequence(F.lit(1), F.lit(RETURN_DAYS)))
    later = days.select("day", "clients", back.alias("back")).groupBy(F.date_sub("day", F.col("back")).alias("day")).agg(
        F.theta_union_agg("clients", SKETCH_BITS).alias("later"))
    both = days.join(later, "day", "left")
    common = F.theta_sketch_estimate(F.theta_intersection("clients", "later"))
    return both.select("day", F.theta_sketch_estimate("clients").alias("clients"),
                       F.when(F.col("later").isNotNull(), common).otherwise(0).cast("long").alias("returning"))
