"""Request-side jobs against plain SQL statements of their rules."""

import pytest

from matchframe.plans import jobs
from matchframe.plans import request_sql as ref
from tests.compare import assert_same, duck

CASES = [
    (jobs.parse_api_requests, ref.PARSE_API_REQUESTS_SQL),
    (jobs.validate_player_names, ref.VALIDATE_PLAYER_NAMES_SQL),
    (jobs.resolve_surface, ref.RESOLVE_SURFACE_SQL),
    (jobs.resolve_player, ref.RESOLVE_PLAYER_SQL),
    (jobs.answer_stats_requests, ref.ANSWER_STATS_REQUESTS_SQL),
    (jobs.head_to_head_pair, ref.HEAD_TO_HEAD_PAIR_SQL),
    (jobs.suggest_players, ref.SUGGEST_PLAYERS_SQL),
    (jobs.write_request_log, ref.WRITE_REQUEST_LOG_SQL),
    (jobs.retain_request_log, ref.RETAIN_REQUEST_LOG_SQL),
    (jobs.daily_endpoint_summary, ref.DAILY_ENDPOINT_SUMMARY_SQL),
    (jobs.reuse_answers, ref.REUSE_ANSWERS_SQL),
    (jobs.admit_ttl_counter, ref.ADMIT_TTL_COUNTER_SQL),
    (jobs.admit_sliding_log, ref.ADMIT_SLIDING_LOG_SQL),
    (jobs.matchup_history, ref.MATCHUP_HISTORY_SQL),
    (jobs.top_searched_players, ref.TOP_SEARCHED_PLAYERS_SQL),
    (jobs.limiter_rejection_summary, ref.LIMITER_REJECTION_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same(job(spark, tables_dir), duck(tables_dir), sql)
