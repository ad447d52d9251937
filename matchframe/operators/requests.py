"""API requests as tables: parsing, name rules, lookups and answers.

A logged request is resolved with equi-joins against the players table, the
pair aggregates of the model table and the per-player statistics; nothing is
looked up row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchframe.functions.keys import surface_id
from matchframe.functions.text import format_player_name, is_valid_player_name, py_strip

PREDICT = "predict_winner"
STATS = "lookup_player_stats"
# Required string fields of each endpoint's JSON body.
REQUIRED_FIELDS = {PREDICT: ("player1", "player2", "court_surface"), STATS: ("player",)}
NAME_FIELDS = ("player", "player1", "player2")
INVALID_REQUEST = "invalid_request"

NO_MATCH_TEMPLATE = "No match found for '%s'. Please check spelling and input format."


def no_match(value: Column) -> Column:
    """The API's error text for a name or surface it cannot resolve."""
    return F.format_string(NO_MATCH_TEMPLATE, value)


def distinct_lines(api: DataFrame) -> DataFrame:
    """Log lines with repeated request ids counted once (repeats are exact
    copies, so a hash distinct keeps one of each with partial aggregation)."""
    return api.distinct()


def is_one_json_value(body: Column) -> Column:
    """Whether a text is one JSON value and nothing more. The parser ignores what
    follows a value; inside a list and inside an object it can't."""
    in_list = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"value":'), body, F.lit("}")))
    return in_list.isNotNull() & in_object.isNotNull()


def parse_api_requests(api: DataFrame) -> DataFrame:
    """One row per API call (POST to one of the two endpoints) with typed
    request fields, ``valid`` and ``error``.

    The body is parsed once into a VARIANT; a field counts only when it is a
    JSON string. Fields of an invalid request are null.
    """
    endpoints = [f"/{PREDICT}", f"/{STATS}"]
    calls = (distinct_lines(api.filter((F.col("method") == "POST") & F.col("path").isin(endpoints)))
             .withColumn("endpoint", F.substring(F.col("path"), 2, 1 << 20))
             .withColumn("_v", F.when(is_one_json_value(F.col("body")), F.expr("try_parse_json(body)"))))
    is_object = F.coalesce(F.expr("schema_of_variant(_v)").startswith("OBJECT"), F.lit(False))

    def field(name: str) -> Column:
        kind = F.expr(f"schema_of_variant(variant_get(_v, '$.{name}'))")
        return F.when(is_object & (kind == "STRING"), F.expr(f"variant_get(_v, '$.{name}', 'string')"))

    for name in NAME_FIELDS + ("court_surface",):
        calls = calls.withColumn(f"_{name}", field(name))
    valid = None
    for endpoint, required in REQUIRED_FIELDS.items():
        holds = F.lit(True)
        for name in required:
            holds = holds & F.col(f"_{name}").isNotNull()
        term = (F.col("endpoint") == endpoint) & holds
        valid = term if valid is None else valid | term
    calls = calls.withColumn("valid", is_object & valid)
    out = [F.col(c) for c in ("request_id", "received_at", "client_ip", "browser_id", "endpoint")]
    for name in NAME_FIELDS + ("court_surface",):
        used = F.lit(False)
        for endpoint, required in REQUIRED_FIELDS.items():
            if name in required:
                used = used | (F.col("endpoint") == endpoint)
        out.append(F.when(F.col("valid") & used, F.col(f"_{name}")).alias(name))
    out += [F.col("valid"), F.when(~F.col("valid"), F.lit(INVALID_REQUEST)).alias("error")]
    return calls.select(*out)


def request_names(parsed: DataFrame) -> DataFrame:
    """``request_id, field, name`` for every non-null name field."""
    pairs = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("name")) for f in NAME_FIELDS])
    return (parsed.select("request_id", F.inline(pairs))
            .filter(F.col("name").isNotNull()))


def validate_player_names(parsed: DataFrame) -> DataFrame:
    """Each name checked with the web form's rule."""
    return request_names(parsed).withColumn("valid", is_valid_player_name(F.col("name")))


def format_player_names(parsed: DataFrame) -> DataFrame:
    """Each name formatted as the web form sends it."""
    return request_names(parsed).select("request_id", "field",
                                        format_player_name(F.col("name")).alias("formatted"))


def normalise_name(name: Column) -> Column:
    """API lookup key of a name: surrounding white space removed, lower case."""
    return F.lower(py_strip(name))


def name_index(players: DataFrame) -> DataFrame:
    """Normalised name to the smallest player id carrying it."""
    return (players.select(normalise_name(F.col("player")).alias("_norm"), "player_id")
            .groupBy("_norm").agg(F.min("player_id").alias("player_id")))


def resolve_player(parsed: DataFrame, players: DataFrame) -> DataFrame:
    """``request_id, field, name, player_id, error`` for every name field."""
    names = request_names(parsed).withColumn("_norm", normalise_name(F.col("name")))
    return (names.join(name_index(players), "_norm", "left")
            .select("request_id", "field", "name", "player_id",
                    F.when(F.col("player_id").isNull(), no_match(F.col("name"))).alias("error")))


def resolve_surface(parsed: DataFrame) -> DataFrame:
    """``request_id, surface_id, error`` for valid prediction requests."""
    rows = parsed.filter((F.col("endpoint") == PREDICT) & F.col("valid"))
    sid = surface_id(F.col("court_surface"))
    return rows.select("request_id", sid.alias("surface_id"),
                       F.when(sid.isNull(), no_match(F.col("court_surface"))).alias("error"))


def _pair_key(a: Column, b: Column):
    sign = F.when(a < b, 1).when(a > b, -1).otherwise(0).cast("long")
    return F.least(a, b), F.greatest(a, b), sign


def pair_aggregates(model: DataFrame) -> DataFrame:
    """Per unordered id pair: ``_d`` = wins of the lower id as player 1 minus
    wins of the higher id as player 1, and ``meetings``."""
    lo, hi, sign = _pair_key(F.col("player1_id"), F.col("player2_id"))
    return (model.select(lo.alias("_lo"), hi.alias("_hi"), (sign * F.col("target")).alias("_sw"))
            .groupBy("_lo", "_hi")
            .agg(F.sum("_sw").cast("long").alias("_d"), F.count(F.lit(1)).alias("meetings")))


def resolved_predictions(parsed: DataFrame, players: DataFrame) -> DataFrame:
    """Valid prediction requests with both player ids resolved (or null)."""
    rows = parsed.filter((F.col("endpoint") == PREDICT) & F.col("valid"))
    index = name_index(players)
    p1 = index.select(F.col("_norm").alias("_n1"), F.col("player_id").alias("player1_id"))
    p2 = index.select(F.col("_norm").alias("_n2"), F.col("player_id").alias("player2_id"))
    return (rows.withColumn("_n1", normalise_name(F.col("player1")))
            .withColumn("_n2", normalise_name(F.col("player2")))
            .join(p1, "_n1", "left").join(p2, "_n2", "left"))


def head_to_head_pair(parsed: DataFrame, players: DataFrame, model: DataFrame) -> DataFrame:
    """Request-time head-to-head and meetings of every resolved prediction."""
    rows = resolved_predictions(parsed, players).filter(
        F.col("player1_id").isNotNull() & F.col("player2_id").isNotNull())
    lo, hi, sign = _pair_key(F.col("player1_id"), F.col("player2_id"))
    keyed = rows.select("request_id", "player1_id", "player2_id", lo.alias("_lo"), hi.alias("_hi"),
                        sign.alias("_s"))
    return (keyed.join(pair_aggregates(model), ["_lo", "_hi"], "left")
            .select("request_id", "player1_id", "player2_id",
                    (F.col("_s") * F.coalesce(F.col("_d"), F.lit(0))).cast("long").alias("head_to_head"),
                    F.coalesce(F.col("meetings"), F.lit(0)).cast("long").alias("meetings")))


def matchup_history(parsed: DataFrame, players: DataFrame, model: DataFrame) -> DataFrame:
    """Every model row between the two resolved players of each prediction."""
    rows = resolved_predictions(parsed, players).filter(
        F.col("player1_id").isNotNull() & F.col("player2_id").isNotNull())
    lo, hi, _ = _pair_key(F.col("player1_id"), F.col("player2_id"))
    keyed = rows.select("request_id", lo.alias("_lo"), hi.alias("_hi"))
    mlo, mhi, _ = _pair_key(F.col("player1_id"), F.col("player2_id"))
    games = model.select("match_id", "seq", "player1_id", "player2_id", "target", "surface_id",
                         mlo.alias("_lo"), mhi.alias("_hi"))
    return keyed.join(games, ["_lo", "_hi"]).select(
        "request_id", "match_id", "seq", "player1_id", "player2_id", "target", "surface_id")


INDENT = "\n\n" + " " * 20


def stats_answer(total_wins: Column, nemesis: Column, favorite: Column) -> Column:
    """The stats lookup's text; a missing value prints as None."""
    def show(c: Column) -> Column:
        return F.coalesce(c.cast("string"), F.lit("None"))
    return F.concat(F.lit("Total Wins: "), show(total_wins), F.lit(INDENT + "Nemesis: "), show(nemesis),
                    F.lit(INDENT + "Favorite Surface: "), show(favorite))


def answer_stats_requests(parsed: DataFrame, players: DataFrame, stats_by_id: DataFrame) -> DataFrame:
    """``request_id, status, answer`` for every player-stats request."""
    rows = parsed.filter(F.col("endpoint") == STATS)
    index = name_index(players)
    joined = (rows.withColumn("_norm", normalise_name(F.col("player")))
              .join(index, "_norm", "left")
              .join(stats_by_id.select("player_id", F.col("total_wins").alias("_tw"),
                                       F.col("nemesis").alias("_nem"),
                                       F.col("favorite_surface").alias("_fav")), "player_id", "left"))
    status = (F.when(~F.col("valid"), 422).when(F.col("player_id").isNull(), 400).otherwise(200)
              .cast("int"))
    answer = (F.when(~F.col("valid"), F.lit(None).cast("string"))
              .when(F.col("player_id").isNull(), no_match(F.col("player")))
              .otherwise(stats_answer(F.col("_tw"), F.col("_nem"), F.col("_fav"))))
    return joined.select("request_id", status.alias("status"), answer.alias("answer"))
