"""Player and matchup features of the cleaned history: dense player ids,
win totals, stored head-to-head, surface ids and the winner-loser hash.

All per-player and per-pair work is an aggregation (partial aggregation runs
before the shuffle, so a player or pair holding a large share of the rows is
reduced map-side) followed by equi-joins on the aggregated keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchframe.functions.keys import matchup_hash as matchup_hash_expr
from matchframe.functions.keys import packed_key, surface_id, unpacked_key

# Id ranking: seq values per bucket, and buckets per group of the second level.
RANK_BUCKET_WIDTH = 1 << 16
RANK_FAN_OUT = 1 << 12


def with_target(clean: DataFrame) -> DataFrame:
    """``target`` is 1 when the winner is player 1, else 0."""
    return clean.withColumn("target", F.when(F.col("winner") == F.col("player1"), 1)
                            .otherwise(0).cast("int"))


def distinct_players(clean: DataFrame) -> DataFrame:
    """Distinct names over both player columns, exact comparison."""
    return (clean.select(F.explode(F.array("player1", "player2")).alias("player"))
            .filter(F.col("player").isNotNull()).distinct())


def _player_appearances(clean: DataFrame) -> DataFrame:
    """Per player: first seq as player 1, first seq as player 2 and wins."""
    rows = with_target(clean).select(F.inline(F.array(
        F.struct(F.col("player1").alias("player"), F.lit(1).alias("side"),
                 F.col("seq").alias("seq"), F.col("target").alias("won")),
        F.struct(F.col("player2").alias("player"), F.lit(2).alias("side"),
                 F.col("seq").alias("seq"), (1 - F.col("target")).alias("won")),
    )))
    return (rows.groupBy("player")
            .agg(F.min(F.when(F.col("side") == 1, F.col("seq"))).alias("first1"),
                 F.min(F.when(F.col("side") == 2, F.col("seq"))).alias("first2"),
                 F.sum("won").cast("long").alias("total_wins")))


def dense_rank_by(df: DataFrame, side_col: str, seq_col: str, out_col: str,
                  width: int = RANK_BUCKET_WIDTH, fan_out: int = RANK_FAN_OUT) -> DataFrame:
    """Number rows 1..N by ``(side, seq)`` (unique per row) without a global
    single-partition sort, a driver action or a cross join.

    Rows fall into ordered buckets of ``width`` consecutive seq values and are
    ranked inside their bucket. A bucket's offset is the number of rows in
    earlier buckets, found in two levels: running totals over buckets grouped
    ``fan_out`` at a time, plus running totals over those groups. Only the
    group totals (seq range / (width * fan_out) rows) are ordered in a single
    partition.
    """
    keyed = df.withColumn("_b", F.floor(F.col(seq_col) / F.lit(width)))
    sizes = (keyed.groupBy(side_col, "_b").agg(F.count(F.lit(1)).alias("_n"))
             .withColumn("_g", F.floor(F.col("_b") / F.lit(fan_out))))
    before = Window.unboundedPreceding
    groups = (sizes.groupBy(side_col, "_g").agg(F.sum("_n").alias("_gn"))
              .withColumn("_goff", F.coalesce(F.sum("_gn").over(
                  Window.orderBy(side_col, "_g").rowsBetween(before, -1)), F.lit(0)))
              .drop("_gn"))
    offsets = (sizes.withColumn("_boff", F.coalesce(F.sum("_n").over(
        Window.partitionBy(side_col, "_g").orderBy("_b").rowsBetween(before, -1)), F.lit(0)))
        .join(groups, [side_col, "_g"])
        .select(side_col, "_b", (F.col("_goff") + F.col("_boff")).alias("_offset")))
    local = F.row_number().over(Window.partitionBy(side_col, "_b").orderBy(seq_col))
    return (keyed.join(offsets, [side_col, "_b"])
            .withColumn(out_col, (F.col("_offset") + local).cast("long"))
            .drop("_b", "_offset"))


def player_index(clean: DataFrame) -> DataFrame:
    """The players table: ``player, player_id, total_wins``.

    Ids run 1..N by first appearance, reading every player-1 value by seq
    before any player-2 value. A player's total counts wins on either side.
    """
    firsts = (_player_appearances(clean)
              .withColumn("_side", F.when(F.col("first1").isNotNull(), 1).otherwise(2))
              .withColumn("_seq", F.coalesce("first1", "first2")))
    return (dense_rank_by(firsts, "_side", "_seq", "player_id")
            .select("player", "player_id", "total_wins"))


def _pair_sign() -> F.Column:
    """+1 when player 1 sorts first, -1 when player 2 does, 0 for a self-pair."""
    return (F.when(F.col("player1") < F.col("player2"), 1)
            .when(F.col("player1") > F.col("player2"), -1).otherwise(0).cast("long"))


def _by_pair(clean: DataFrame) -> DataFrame:
    """Cleaned matches with ``low`` and ``high``, the names of both players in
    order, and ``sign``, which tells who of them is player 1. Keys are packed."""
    return with_target(clean).withColumn("match_id", packed_key(F.col("match_id"))).withColumn(
        "low", F.least("player1", "player2")).withColumn("high", F.greatest("player1", "player2")).withColumn("sign", _pair_sign())


def _pair_leads(signed: DataFrame) -> DataFrame:
    """``low, high, lead``: for a match (a, b), ``sign * lead`` is the head-to-head,
    wins of a as player 1 against b minus wins of b as player 1 against a."""
    return signed.groupBy("low", "high").agg(F.sum(F.col("sign") * F.col("target")).alias("lead"))


def _with_pair_players(pairs: DataFrame, players: DataFrame) -> DataFrame:
    """Add ``low_player`` and ``high_player``, each with id and win total. There are
    fewer pairs than matches, so this is cheaper than to look up each match's players."""
    of = lambda side: players.select(F.col("player").alias(side), F.struct("player_id", "total_wins").alias(f"{side}_player"))
    return pairs.join(of("low"), "low", "left").join(of("high"), "high", "left")


def head_to_head_feature(clean: DataFrame) -> DataFrame:
    """``match_id, head_to_head`` for every cleaned match."""
    signed = _by_pair(clean)
    return signed.join(_pair_leads(signed), ["low", "high"]).select(
        unpacked_key(F.col("match_id")).alias("match_id"), (F.col("sign") * F.col("lead")).cast("long").alias("head_to_head"))


def _with_player_ids(clean: DataFrame, players: DataFrame) -> DataFrame:
    """Add ids and win totals of both players (two equi-joins on the name)."""
    p1 = players.select(F.col("player").alias("player1"), F.col("player_id").alias("player1_id"),
                        F.col("total_wins").alias("total_wins_player1"))
    p2 = players.select(F.col("player").alias("player2"), F.col("player_id").alias("player2_id"),
                        F.col("total_wins").alias("total_wins_player2"))
    return clean.join(p1, "player1", "left").join(p2, "player2", "left")


def matchup_hash(clean: DataFrame, players: DataFrame) -> DataFrame:
    """``match_id, winner_id, loser_id, winner_loser_hash`` of cleaned matches."""
    ided = with_target(_with_player_ids(clean, players))
    home = F.col("target") == 1
    return (ided.withColumn("winner_id", F.when(home, F.col("player1_id")).otherwise(F.col("player2_id")))
            .withColumn("loser_id", F.when(home, F.col("player2_id")).otherwise(F.col("player1_id")))
            .select("match_id", "winner_id", "loser_id",
                    matchup_hash_expr(F.col("winner_id"), F.col("loser_id")).alias("winner_loser_hash")))


def prepare_model_table(clean: DataFrame, players: DataFrame) -> DataFrame:
    """The model table: one row per cleaned match on a known surface.

    Ids, totals and head-to-head are computed over every cleaned match before
    rows with an unknown surface are dropped. All are known per pair of players,
    so a match is shuffled only once, to meet its pair.
    """
    signed = _by_pair(clean).withColumn("surface_id", surface_id(F.col("court_surface")))
    pairs = _with_pair_players(_pair_leads(signed), players)
    low_first, home = F.col("sign") >= 0, F.col("target") == 1
    rows = (signed.filter(F.col("surface_id").isNotNull()).join(pairs, ["low", "high"])
            .withColumn("first", F.when(low_first, F.col("low_player")).otherwise(F.col("high_player")))
            .withColumn("second", F.when(low_first, F.col("high_player")).otherwise(F.col("low_player"))))
    first_id, second_id = F.col("first.player_id"), F.col("second.player_id")
    return rows.select(
        "seq", unpacked_key(F.col("match_id")).alias("match_id"), first_id.alias("player1_id"), second_id.alias("player2_id"), "target",
        F.col("first.total_wins").alias("total_wins_player1"), F.col("second.total_wins").alias("total_wins_player2"),
        (F.col("sign") * F.col("lead")).cast("long").alias("head_to_head"), "surface_id",
        matchup_hash_expr(F.when(home, first_id).otherwise(second_id), F.when(home, second_id).otherwise(first_id)).alias("winner_loser_hash"))


def player_perspective(model: DataFrame) -> DataFrame:
    """Each model row seen from both sides: ``seq, side, player_id,
    opponent_id, won, surface_id, head_to_head`` (plus the side's stored
    total as ``own_total_wins``)."""
    return model.select(F.inline(F.array(
        F.struct(F.col("seq"), F.lit(1).alias("side"), F.col("player1_id").alias("player_id"),
                 F.col("player2_id").alias("opponent_id"), F.col("target").alias("won"),
                 F.col("surface_id"), F.col("head_to_head"),
                 F.col("total_wins_player1").alias("own_total_wins")),
        F.struct(F.col("seq"), F.lit(2).alias("side"), F.col("player2_id").alias("player_id"),
                 F.col("player1_id").alias("opponent_id"), (1 - F.col("target")).alias("won"),
                 F.col("surface_id"), F.col("head_to_head"),
                 F.col("total_wins_player2").alias("own_total_wins")),
    ))).withColumn("side", F.col("side").cast("int")).withColumn("won", F.col("won").cast("int"))


__all__ = [
    "with_target", "distinct_players", "player_index", "head_to_head_feature", "matchup_hash",
    "prepare_model_table", "player_perspective", "dense_rank_by",
]


def head_to_head_drift(clean: DataFrame, players: DataFrame, model: DataFrame) -> DataFrame:
    """Per pair in the model table, seen from the smaller id: the ``stored``
    head-to-head, the one ``requested`` from model rows alone, their ``drift``
    and the ``dropped_matches`` that cause it (on no known surface)."""
    low, high = F.least("player1_id", "player2_id"), F.greatest("player1_id", "player2_id")
    seen = F.when(F.col("player1_id") == low, 1).otherwise(-1)
    # In a name's matches against itself, wins and losses cancel out.
    won = F.when(F.col("player1_id") == F.col("player2_id"), 0).otherwise(seen * F.col("target"))
    pairs = model.groupBy(low.alias("low"), high.alias("high")).agg(
        F.max(seen * F.col("head_to_head")).alias("stored"), F.sum(won).alias("requested"), F.count(F.lit(1)).alias("kept"))
    played = _with_player_ids(clean, players).groupBy(low.alias("low"), high.alias("high")).agg(F.count(F.lit(1)).alias("played"))
    return pairs.join(played, ["low", "high"]).select(
        F.col("low").alias("player1_id"), F.col("high").alias("player2_id"), F.col("stored").cast("long").alias("stored"),
        F.col("requested").cast("long").alias("requested"), (F.col("stored") - F.col("requested")).cast("long").alias("drift"),
        (F.col("played") - F.col("kept")).cast("long").alias("dropped_matches"))
