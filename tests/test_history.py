"""Match history, cleaning, features and stats against plain SQL statements."""

import pytest

from matchframe.operators import clean, matches
from matchframe.plans import jobs
from matchframe.plans import history_sql as ref
from matchframe.sources import tables
from tests.compare import assert_same, duck

CASES = [
    (jobs.drop_malformed_matches, ref.DROP_MALFORMED_MATCHES_SQL),
    (jobs.match_key, ref.MATCH_KEY_SQL),
    (jobs.derive_winner_loser, ref.DERIVE_WINNER_LOSER_SQL),
    (jobs.dedupe_matches, ref.DEDUPE_MATCHES_SQL),
    (jobs.conflicting_duplicates, ref.CONFLICTING_DUPLICATES_SQL),
    (jobs.complete_match_date, ref.COMPLETE_MATCH_DATE_SQL),
    (jobs.drop_yearless_events, ref.DROP_YEARLESS_EVENTS_SQL),
    (jobs.filter_min_year, ref.FILTER_MIN_YEAR_SQL),
    (jobs.distinct_event_names, ref.DISTINCT_EVENT_NAMES_SQL),
    (jobs.assign_event_name, ref.ASSIGN_EVENT_NAME_SQL),
    (jobs.enrich_surface, ref.ENRICH_SURFACE_SQL),
    (jobs.events_without_surface, ref.EVENTS_WITHOUT_SURFACE_SQL),
    (jobs.season_surface_counts, ref.SEASON_SURFACE_COUNTS_SQL),
    (jobs.distinct_players, ref.DISTINCT_PLAYERS_SQL),
    (jobs.head_to_head_feature, ref.HEAD_TO_HEAD_FEATURE_SQL),
    (jobs.matchup_hash, ref.MATCHUP_HASH_SQL),
    (jobs.player_perspective, ref.PLAYER_PERSPECTIVE_SQL),
    (jobs.lookup_total_wins, ref.LOOKUP_TOTAL_WINS_SQL),
    (jobs.nemesis, ref.NEMESIS_SQL),
    (jobs.favorite_surface, ref.FAVORITE_SURFACE_SQL),
    (jobs.player_surface_records, ref.PLAYER_SURFACE_RECORDS_SQL),
    (jobs.build_match_history, ref.MATCH_HISTORY_SQL),
    (jobs.clean_matches, ref.CLEAN_MATCHES_SQL),
    (jobs.player_index, ref.PLAYER_INDEX_SQL),
    (jobs.prepare_model_table, ref.MODEL_TABLE_SQL),
    (jobs.player_stats, ref.PLAYER_STATS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same(job(spark, tables_dir), duck(tables_dir), sql)


def test_titles_read_the_history_once(spark, small_dir):
    """What depends on the titles alone is made from stored titles, not from every match again."""
    raw = tables.read_raw_matches(spark, small_dir)
    titles = clean.title_dimension(matches.build_match_history(raw), tables.read_surface_lookup(spark, small_dir))
    assert titles.count() > 100
    assert not set(raw.inputFiles()) & set(titles.inputFiles())
