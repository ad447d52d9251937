"""Keys, hashes, scores and dates of match rows as built-in column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchframe.functions.text import PY_WHITESPACE, strip_chars

# A stored date is complete when it starts with a year, a hyphen, two digits,
# any one character and two digits (for example 2023-28.03. 19:30).
COMPLETE_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}.[0-9]{2}"
# Year, day and month at the start of a completed date.
DAY_PATTERN = r"^([0-9]{4})-([0-9]{2})\.([0-9]{2})"
# The first run of four ASCII digits in a page title is the season year.
YEAR_RUN_PATTERN = r"([0-9]{4})"
# An event name sits between "ATP", one white-space character, and a year.
EVENT_NAME_PATTERN = rf"ATP[{PY_WHITESPACE}](.+?)[{PY_WHITESPACE}]\d{{4}}"
# A set score after surrounding white space is removed: optional sign, ASCII digits.
SCORE_PATTERN = r"^[+-]?[0-9]+$"
# What nearly every score is, and needs no white space removed.
PLAIN_SCORE_PATTERN = r"^[0-9]\z"


def match_key(event_id: Column, source_match_id: Column, match_date: Column) -> Column:
    """Lower-case hex SHA-256 of title, element id and raw date, no separator.

    Element ids repeat across events, so all three parts are needed; a null
    part gives a null key.
    """
    return F.sha2(F.concat(event_id, source_match_id, match_date), 256)


def packed_key(match_id: Column) -> Column:
    """A match key as bytes, half as long as its hex digits, for rows that are
    shuffled. What isn't lower-case hex stays a text beside them."""
    digits = F.unhex(match_id)
    return F.struct(digits.alias("digits"), F.when(~F.lower(F.hex(digits)).eqNullSafe(match_id), match_id).alias("text"))


def unpacked_key(packed: Column) -> Column:
    """The match key that :func:`packed_key` was made from."""
    return F.coalesce(packed["text"], F.lower(F.hex(packed["digits"])))


def score_value(score: Column) -> Column:
    """Integer value of a set score, or null when it is not a valid score."""
    text = strip_chars(score, PY_WHITESPACE)
    return (F.when(score.rlike(PLAIN_SCORE_PATTERN), score.try_cast("int"))
            .when(text.rlike(SCORE_PATTERN), text.try_cast("int")))


def title_year(event_id: Column) -> Column:
    """The first four-digit run of a title, or null when there is none."""
    run = F.regexp_extract(event_id, YEAR_RUN_PATTERN, 1)
    return F.when(run != "", run)


def is_complete_date(match_date: Column) -> Column:
    return F.coalesce(match_date.rlike(COMPLETE_DATE_PATTERN), F.lit(False))


def complete_match_date(event_id: Column, match_date: Column) -> Column:
    """Prefix an incomplete raw date with the title's year and a hyphen.

    Always derived from the stored raw date, so running it again never adds a
    second prefix.
    """
    return date_in_year(title_year(event_id), match_date)


def date_in_year(year: Column, match_date: Column) -> Column:
    """The raw date, prefixed with a title's year when it lacks one."""
    dated = F.concat(year, F.lit("-"), match_date)
    return F.when(is_complete_date(match_date), match_date).otherwise(F.coalesce(dated, match_date))


def match_year(completed_date: Column) -> Column:
    """Integer of the first four characters when they are ASCII digits, else null."""
    head = F.substring(completed_date, 1, 4)
    return F.when(head.rlike(r"^[0-9]{4}$"), head.cast("int"))


def match_day(completed_date: Column) -> Column:
    """The calendar date that a completed date such as 2023-28.03. 19:30 starts
    with, or null when it names no real day."""
    parts = [F.regexp_extract(completed_date, DAY_PATTERN, group) for group in (1, 3, 2)]
    return F.concat_ws("-", *parts).try_cast("date")


def event_name(event_id: Column) -> Column:
    """The event name a title mentions, or null when the title has none."""
    name = F.regexp_extract(event_id, EVENT_NAME_PATTERN, 1)
    return F.when(name != "", name)


def matchup_hash(winner_id: Column, loser_id: Column) -> Column:
    """Integer of the first 12 hex digits of SHA-256 of '{winner_id}#{loser_id}'."""
    digest = F.sha2(F.concat(winner_id.cast("string"), F.lit("#"), loser_id.cast("string")), 256)
    return F.conv(F.substring(digest, 1, 12), 16, 10).cast("long")


SURFACE_IDS = (("Hard Court", 1), ("Clay", 2), ("Grass", 3))


def surface_id(court_surface: Column) -> Column:
    """Surface id of an exact surface name (case and spaces count), else null."""
    expr = None
    for name, sid in SURFACE_IDS:
        expr = (F.when(court_surface == name, F.lit(sid)) if expr is None
                else expr.when(court_surface == name, F.lit(sid)))
    return expr.cast("int")


def surface_name(surface_id_col: Column) -> Column:
    """Surface name of a surface id, else null."""
    expr = None
    for name, sid in SURFACE_IDS:
        expr = (F.when(surface_id_col == sid, F.lit(name)) if expr is None
                else expr.when(surface_id_col == sid, F.lit(name)))
    return expr
