"""Cleaning of the match history: dates, yearless events, early seasons,
event names and court surfaces.

Titles are few compared with matches, so title-level work (bad titles, event
names) runs on distinct titles and joins back on the exact title.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchframe.functions import keys
from matchframe.functions.text import ascii_lower
from matchframe.sources.staging import stage

DEFAULT_MIN_YEAR = 2010


def complete_match_date(matches: DataFrame) -> DataFrame:
    """Replace ``match_date`` with the completed date (raw date prefixed with
    the title's year when it lacks one)."""
    return matches.withColumn("match_date",
                              keys.complete_match_date(F.col("event_id"), F.col("match_date")))


def yearless_titles(completed: DataFrame) -> DataFrame:
    """Distinct titles (``event_id``) without a year of which a row still has an
    incomplete date. Titles compare exactly."""
    return (completed
            .filter(keys.title_year(F.col("event_id")).isNull()
                    & ~keys.is_complete_date(F.col("match_date")))
            .select("event_id").distinct())


def drop_yearless_events(completed: DataFrame) -> DataFrame:
    """Drop every row of a yearless title."""
    return completed.join(yearless_titles(completed), "event_id", "left_anti")


def filter_min_year(df: DataFrame, cutoff: int = DEFAULT_MIN_YEAR) -> DataFrame:
    """Add ``match_year`` and keep rows from the cutoff season on; a date
    without a leading year is dropped."""
    return (df.withColumn("match_year", keys.match_year(F.col("match_date")))
            .filter(F.col("match_year") >= F.lit(cutoff)))


def distinct_event_names(df: DataFrame) -> DataFrame:
    """Distinct event names captured from titles (case and spaces count)."""
    titles = df.select("event_id").distinct()
    return (titles.select(keys.event_name(F.col("event_id")).alias("event_name"))
            .filter(F.col("event_name").isNotNull()).distinct())


def _title_candidates(titles: DataFrame, names: DataFrame) -> DataFrame:
    """The texts following an 'ATP ' of a title (ASCII case ignored) that are as
    long as some event name, as (event_id, candidate): the keys an event name must
    equal to match."""
    lengths = names.agg(F.collect_set(F.length("event_name"))).scalar()
    starts = F.filter(F.sequence(F.lit(1), F.greatest(F.length("_low"), F.lit(1))),
                      lambda p: F.substring("_low", p, 4) == F.lit("atp "))
    return (titles.select("event_id", ascii_lower(F.col("event_id")).alias("_low"))
            .select("event_id", "_low", starts.alias("_starts"))
            .select("event_id", "_low", F.explode("_starts").alias("_p"))
            .select("event_id", F.substring("_low", F.col("_p") + 4, F.length("_low")).alias("_rest"), lengths.alias("_lengths"))
            .select("event_id", F.explode(F.transform("_lengths", lambda n: F.substring(F.col("_rest"), F.lit(1), n))).alias("candidate"))
            .filter(F.col("candidate") != "")
            .distinct())


def matching_names(titles: DataFrame, names: DataFrame) -> DataFrame:
    """``event_id, event_name`` for each name n of which the title contains 'ATP ' + n
    (ASCII case ignored).

    Instead of testing every (title, name) pair, each distinct title expands
    into the texts that follow its 'ATP ' prefixes and have the length of a name,
    and those are equi-joined with the lower-cased names.
    """
    keyed_names = names.select("event_name", ascii_lower(F.col("event_name")).alias("candidate"))
    return _title_candidates(titles, names).join(keyed_names, "candidate").select("event_id", "event_name")


def assign_event_name(df: DataFrame, names: DataFrame) -> DataFrame:
    """Add ``event_name``: the longest of the title's matching names, ties to the
    greatest name; else null."""
    best = (matching_names(df.select("event_id").distinct(), names)
            .groupBy("event_id")
            .agg(F.max(F.struct(F.length("event_name").alias("len"),
                                F.col("event_name").alias("name"))).alias("_best"))
            .select("event_id", F.col("_best.name").alias("event_name")))
    return df.join(best, "event_id", "left")


def surface_dimension(lookup: DataFrame) -> DataFrame:
    """One row per exact event name; empty surfaces count as unknown.
    Identical repeated rows count once; conflicting rows keep the greatest."""
    surface = F.when(F.col("court_surface") != "", F.col("court_surface"))
    return (lookup.filter(F.col("event_name").isNotNull())
            .groupBy("event_name").agg(F.max(surface).alias("court_surface")))


def enrich_surface(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add ``court_surface`` by exact event name (a null name gives null)."""
    return df.join(surface_dimension(lookup), "event_name", "left")


def title_dimension(history: DataFrame, lookup: DataFrame, cutoff: int = DEFAULT_MIN_YEAR) -> DataFrame:
    """Per title: whether it is kept, its event name and court surface.

    Every cleaning rule above the row level depends on the title alone, plus
    the set of event names of the titles that survive. One aggregation over
    the history gives each title's flags (a row with an incomplete date, a
    row from the cutoff season on); names and surfaces are then assigned on
    this small table instead of on every match row. The surviving titles are
    stored, since names and surfaces read them several times.
    """
    completed = keys.complete_match_date(F.col("event_id"), F.col("match_date"))
    flags = (history.groupBy("event_id").agg(
        F.max((~keys.is_complete_date(completed)).cast("int")).alias("_incomplete"),
        F.max((keys.match_year(completed) >= F.lit(cutoff)).cast("int")).alias("_recent")))
    kept = stage(flags.filter(~((F.col("_incomplete") == 1) & keys.title_year(F.col("event_id")).isNull())
                              & (F.col("_recent") == 1)).select("event_id"), "kept-titles")
    names = distinct_event_names(kept)
    named = assign_event_name(kept, names)
    return enrich_surface(named, lookup)


def clean_matches(matches: DataFrame, lookup: DataFrame, cutoff: int = DEFAULT_MIN_YEAR) -> DataFrame:
    """The cleaned match history, in order: complete dates, drop yearless
    events, keep seasons from the cutoff, attach event name and surface.

    Row-level steps are narrow expressions; the title-level steps come from
    :func:`title_dimension`, stored once and joined back on the exact title
    (as a stored table its size is known, so Spark picks the join by it).
    """
    titles = title_dimension(matches, lookup, cutoff).withColumn("title_year", keys.title_year(F.col("event_id")))
    rows = matches.join(stage(titles, "titles"), "event_id").withColumn(
        "match_date", keys.date_in_year(F.col("title_year"), F.col("match_date")))
    return filter_min_year(rows, cutoff).select(
        "match_id", "seq", "event_id", "match_date", "player1", "player1_country",
        "player2", "player2_country", "winner", "loser", "match_year", "event_name",
        "court_surface")
