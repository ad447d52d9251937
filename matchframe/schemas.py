"""Explicit schemas of every table the jobs read or write."""

from pyspark.sql.types import (
    BooleanType, DateType, DoubleType, IntegerType, LongType, StringType, StructField,
    StructType, TimestampType,
)


def _struct(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, I = StringType(), LongType(), IntegerType()

RAW_MATCHES = _struct(
    ("seq", L), ("event_id", S), ("source_match_id", S), ("match_date", S),
    ("player1", S), ("player1_country", S), ("player2", S), ("player2_country", S),
    ("sets1", S), ("sets2", S),
)

RESULT_PAGES = _struct(("page_seq", L), ("url", S), ("fetched_at", TimestampType()), ("html", S))
ARCHIVE_PAGES = RESULT_PAGES

SURFACE_LOOKUP = _struct(("event_name", S), ("court_surface", S))

API_REQUESTS = _struct(
    ("request_id", L), ("received_at", TimestampType()), ("client_ip", S), ("browser_id", S),
    ("method", S), ("path", S), ("status", I), ("duration_ms", L), ("user_agent", S), ("body", S),
)

PLAYER_SEARCHES = _struct(("search_id", L), ("browser_id", S), ("typed_at", TimestampType()), ("term", S))

MATCHES = _struct(
    ("match_id", S), ("seq", L), ("event_id", S), ("match_date", S),
    ("player1", S), ("player1_country", S), ("player2", S), ("player2_country", S),
    ("winner", S), ("loser", S),
)

CLEAN_MATCHES = StructType(MATCHES.fields + [
    StructField("match_year", I, True), StructField("event_name", S, True),
    StructField("court_surface", S, True),
])

PLAYERS = _struct(("player", S), ("player_id", L), ("total_wins", L))

SURFACES = _struct(("court_surface", S), ("surface_id", I))

MODEL_ROWS = _struct(
    ("seq", L), ("match_id", S), ("player1_id", L), ("player2_id", L), ("target", I),
    ("total_wins_player1", L), ("total_wins_player2", L), ("head_to_head", L),
    ("surface_id", I), ("winner_loser_hash", L),
)

REQUEST_LOG = _struct(
    ("request_id", L), ("log_date", DateType()), ("logged_at", TimestampType()), ("level", S),
    ("message", S), ("method", S), ("path_segment", S), ("status", I),
    ("response_time_ms", L), ("request_body", S), ("user_agent", S), ("ip_address", S),
)

TABLE_SCHEMAS = {
    "raw_matches": RAW_MATCHES,
    "result_pages": RESULT_PAGES,
    "archive_pages": ARCHIVE_PAGES,
    "surface_lookup": SURFACE_LOOKUP,
    "api_requests": API_REQUESTS,
    "player_searches": PLAYER_SEARCHES,
}

__all__ = [
    "RAW_MATCHES", "RESULT_PAGES", "ARCHIVE_PAGES", "SURFACE_LOOKUP", "API_REQUESTS",
    "PLAYER_SEARCHES", "MATCHES", "CLEAN_MATCHES", "PLAYERS", "SURFACES", "MODEL_ROWS",
    "REQUEST_LOG", "TABLE_SCHEMAS", "BooleanType", "DoubleType",
]
