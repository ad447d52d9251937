"""From raw extracted match rows to the deduplicated match history.

Every step is a narrow column expression except deduplication, which is one
aggregation on the match key with map-side partial aggregation, so a match
scraped many times is reduced before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchframe.functions.keys import match_key, score_value

# The placeholder flag title and the country it stands for.
DEFAULT_COUNTRY_RECODE = {"World": "Russia"}

MATCH_COLUMNS = [
    "match_id", "seq", "event_id", "match_date", "player1", "player1_country",
    "player2", "player2_country", "winner", "loser",
]

MISSING_FIELD = "missing_field"
BAD_SCORE = "bad_score"


def validate_raw_matches(raw: DataFrame) -> DataFrame:
    """Add ``sets1_value``, ``sets2_value`` and a rejection ``reason``.

    ``missing_field`` when id, date or a player name is null; else
    ``bad_score`` when a score is null or not an optionally signed integer;
    else null (the row is kept). Null countries never reject a row.
    """
    s1 = score_value(F.col("sets1"))
    s2 = score_value(F.col("sets2"))
    missing = (F.col("source_match_id").isNull() | F.col("match_date").isNull()
               | F.col("player1").isNull() | F.col("player2").isNull())
    return (raw.withColumn("sets1_value", s1).withColumn("sets2_value", s2)
            .withColumn("reason", F.when(missing, F.lit(MISSING_FIELD))
                        .when(F.col("sets1_value").isNull() | F.col("sets2_value").isNull(),
                              F.lit(BAD_SCORE))))


def drop_malformed_matches(raw: DataFrame) -> DataFrame:
    """One row per raw row: ``seq, sets1_value, sets2_value, reason``."""
    return validate_raw_matches(raw).select("seq", "sets1_value", "sets2_value", "reason")


def valid_matches(raw: DataFrame) -> DataFrame:
    """Raw rows that pass validation, with their integer scores."""
    return validate_raw_matches(raw).filter(F.col("reason").isNull()).drop("reason")


def rejected_matches(raw: DataFrame) -> DataFrame:
    """Raw rows that fail validation, with their reason (the quarantine)."""
    return validate_raw_matches(raw).filter(F.col("reason").isNotNull())


def recode_country(df: DataFrame, mapping: dict | None = None) -> DataFrame:
    """Replace exact country values in both country columns (nulls stay)."""
    mapping = DEFAULT_COUNTRY_RECODE if mapping is None else mapping
    for column in ("player1_country", "player2_country"):
        expr = F.col(column)
        for old, new in mapping.items():
            expr = F.when(F.col(column) == old, F.lit(new)).otherwise(expr)
        df = df.withColumn(column, expr)
    return df


def derive_winner_loser(valid: DataFrame, mapping: dict | None = None) -> DataFrame:
    """Add ``winner`` and ``loser``: player 1 wins only with more sets; a tie
    goes to player 2. Countries are recoded."""
    home_won = F.col("sets1_value") > F.col("sets2_value")
    return (recode_country(valid, mapping)
            .withColumn("winner", F.when(home_won, F.col("player1")).otherwise(F.col("player2")))
            .withColumn("loser", F.when(home_won, F.col("player2")).otherwise(F.col("player1"))))


def with_match_key(df: DataFrame) -> DataFrame:
    return df.withColumn("match_id", match_key(F.col("event_id"), F.col("source_match_id"),
                                               F.col("match_date")))


def match_keys(raw: DataFrame) -> DataFrame:
    """``seq, match_id`` for every raw row whose three key parts are present."""
    return with_match_key(raw).filter(F.col("match_id").isNotNull()).select("seq", "match_id")


def match_rows(raw: DataFrame, mapping: dict | None = None) -> DataFrame:
    """Valid raw rows as match rows (before deduplication)."""
    return with_match_key(derive_winner_loser(valid_matches(raw), mapping))


def first_copies(rows: DataFrame, order_col: str = "seq",
                 carry: list[str] | None = None) -> DataFrame:
    """Keep the row with the smallest ``order_col`` per ``match_id``.

    One aggregation of ``min(struct(order, columns...))``: the partial
    aggregate runs before the shuffle, so heavily repeated matches are
    collapsed map-side.
    """
    carry = carry or [c for c in MATCH_COLUMNS if c not in ("match_id", order_col)]
    first = F.min(F.struct(F.col(order_col).alias(order_col), *[F.col(c) for c in carry]))
    return (rows.groupBy("match_id").agg(first.alias("_first"))
            .select("match_id", *[F.col(f"_first.{c}").alias(c) for c in [order_col] + carry]))


def build_match_history(raw: DataFrame, mapping: dict | None = None) -> DataFrame:
    """The match table: one row per match key, the first scraped copy."""
    return with_results(first_scraped(raw, mapping))


def first_scraped(raw: DataFrame, mapping: dict | None = None) -> DataFrame:
    """The first scraped copy of every match, without what follows from the rest.

    Copies are told by the text that their key is the hash of: unlike a hash, it
    repeats what the row holds, so it takes little room when rows are shuffled.
    """
    rows = derive_winner_loser(valid_matches(raw), mapping).withColumn("home_won", F.col("winner") == F.col("player1"))
    carried = ["seq", "event_id", "match_date", "player1", "player1_country", "player2", "player2_country", "home_won"]
    first = rows.groupBy(F.concat("event_id", "source_match_id", "match_date").alias("text")).agg(
        F.min(F.struct(*carried)).alias("first")).select("text", "first.*")
    length = F.length("text") - F.length("event_id") - F.length("match_date")
    return first.select(*carried, F.substring("text", F.length("event_id") + 1, length).alias("source_match_id"))


def with_results(scraped: DataFrame) -> DataFrame:
    """Rows of :func:`first_scraped` as match rows, with key, winner and loser."""
    home_won = F.col("home_won")
    return (with_match_key(scraped)
            .withColumn("winner", F.when(home_won, F.col("player1")).otherwise(F.col("player2")))
            .withColumn("loser", F.when(home_won, F.col("player2")).otherwise(F.col("player1")))
            .select(*MATCH_COLUMNS))


def corrected_history(raw: DataFrame) -> DataFrame:
    """The match table as it would be if later copies of a match corrected the
    first one: players, winner and loser come from the last valid copy, all else,
    the seq included, from the first."""
    shown = ["player1", "player2", "winner", "loser"]
    rows = match_rows(raw).select(*MATCH_COLUMNS)
    last = rows.groupBy("match_id").agg(F.max_by(F.struct(*shown), "seq").alias("last"))
    return first_copies(rows).drop(*shown).join(last, "match_id").select("*", "last.*").select(*MATCH_COLUMNS)


def dedupe_matches(raw: DataFrame) -> DataFrame:
    """Per valid raw row: its key, whether it is the kept copy and the kept seq.

    The smallest seq per key comes from a hash aggregate and is joined back,
    which adaptive execution can split when one key is very hot.
    """
    keyed = with_match_key(valid_matches(raw)).select("seq", "match_id")
    firsts = keyed.groupBy("match_id").agg(F.min("seq").alias("first_seq"))
    return (keyed.join(firsts, "match_id")
            .select("seq", "match_id", (F.col("seq") == F.col("first_seq")).alias("kept"),
                    "first_seq"))


def conflicting_duplicates(raw: DataFrame) -> DataFrame:
    """Matches held by two or more valid rows, and how many copies disagree
    with the kept one on names, countries or scores (nulls equal nulls)."""
    compared = ["player1", "player2", "player1_country", "player2_country",
                "sets1_value", "sets2_value"]
    keyed = with_match_key(valid_matches(raw)).select("match_id", "seq", *compared)
    kept = (keyed.groupBy("match_id")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.min(F.struct("seq", *compared)).alias("_kept"))
            .filter(F.col("copies") >= 2))
    differs = None
    for c in compared:
        term = ~F.col(c).eqNullSafe(F.col(f"_kept.{c}"))
        differs = term if differs is None else differs | term
    return (keyed.join(kept, "match_id")
            .groupBy("match_id")
            .agg(F.first("copies").alias("copies"), F.min("_kept.seq").alias("kept_seq"),
                 F.sum(F.when((F.col("seq") != F.col("_kept.seq")) & differs, 1).otherwise(0))
                 .cast("long").alias("differing_copies")))
