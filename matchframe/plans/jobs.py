"""Runnable jobs: each takes a session and the folder holding the input
tables and returns the job's result as a DataFrame.

They compose the operators into the plans a data team runs: building and
cleaning the match history, the model tables, player statistics, request-log
reports and so on. Jobs that must leave tables behind write them under the
session's checkpoint folder and return what they wrote.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.operators import clean as clean_ops
from matchframe.operators import (
    cache, crawl, features, limiters, lineage, matches, model, past_features, ratings, reports, request_log, requests,
    revisions, rivalries, search, spellings, stats, stats_changes, visits,
)
from matchframe.plans import backtest, forest, ingest, pipeline, serving
from matchframe.session import code_fingerprint, scratch_path, stable_path
from matchframe.sources import log_store, pages, store, tables
from matchframe.sources.staging import stage

# ---------------------------------------------------------------- match history


def drop_malformed_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw match row with its integer scores and rejection reason; the
    rejected rows are also written to a quarantine table."""
    raw = tables.read_raw_matches(spark, tables_dir)
    matches.rejected_matches(raw).write.parquet(scratch_path(spark, "quarantine/raw_matches"))
    return matches.drop_malformed_matches(raw)


def match_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stable match key of every raw row whose key parts are present."""
    return matches.match_keys(tables.read_raw_matches(spark, tables_dir))


def derive_winner_loser(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Winner, loser and recoded countries of every valid raw row."""
    valid = matches.valid_matches(tables.read_raw_matches(spark, tables_dir))
    return matches.derive_winner_loser(valid).select(
        "seq", "winner", "loser", "player1_country", "player2_country")


def dedupe_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which valid raw rows are kept as the first copy of their match."""
    return matches.dedupe_matches(tables.read_raw_matches(spark, tables_dir))


def build_match_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The deduplicated match table, written (with the quarantine of rejected
    raw rows) and read back."""
    root = scratch_path(spark, "match_history")
    ingest.seed_store_from_raw(spark, tables.read_raw_matches(spark, tables_dir), f"{root}/matches",
                               f"{root}/quarantine")
    return store.read_match_store(spark, f"{root}/matches")


def conflicting_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matches scraped more than once, with the number of disagreeing copies."""
    return matches.conflicting_duplicates(tables.read_raw_matches(spark, tables_dir))


# ---------------------------------------------------------------- cleaning


def complete_match_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each match's date completed with its title's season year."""
    return clean_ops.complete_match_date(pipeline.match_history(spark, tables_dir)).select(
        "match_id", "match_date")


def drop_yearless_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matches left after removing events whose titles and dates lack a year."""
    completed = clean_ops.complete_match_date(pipeline.match_history(spark, tables_dir))
    return clean_ops.drop_yearless_events(completed).select("match_id", "event_id", "match_date")


def _recent(spark: SparkSession, tables_dir: str) -> DataFrame:
    completed = clean_ops.complete_match_date(pipeline.match_history(spark, tables_dir))
    return clean_ops.filter_min_year(clean_ops.drop_yearless_events(completed))


def filter_min_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matches from the 2010 season on, with their season year."""
    return _recent(spark, tables_dir).select("match_id", "match_year")


def distinct_event_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct event names mentioned by the titles of recent matches."""
    return clean_ops.distinct_event_names(_recent(spark, tables_dir))


def assign_event_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The event name each recent match's title refers to."""
    recent = _recent(spark, tables_dir)
    return clean_ops.assign_event_name(recent, clean_ops.distinct_event_names(recent)).select(
        "match_id", "event_name")


def enrich_surface(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The court surface of each recent match's event."""
    return pipeline.cleaned_history(spark, tables_dir).select("match_id", "court_surface")


def clean_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned match history, written partitioned by season and read back."""
    path = scratch_path(spark, "clean_matches")
    store.write_clean_matches(pipeline.cleaned_history(spark, tables_dir), path)
    return store.read_clean_matches(spark, path)


def events_without_surface(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events whose cleaned matches lack a surface, to maintain the lookup."""
    return reports.events_without_surface(pipeline.cleaned_history(spark, tables_dir))


def season_surface_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matches and distinct players per season and surface."""
    return reports.season_surface_counts(pipeline.cleaned_history(spark, tables_dir))


def approx_season_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matches and approximate distinct players per season."""
    return reports.approx_season_players(pipeline.cleaned_history(spark, tables_dir))


# ---------------------------------------------------------------- features and stats


def distinct_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct player names of the cleaned history."""
    return features.distinct_players(pipeline.cleaned_history(spark, tables_dir))


def player_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The players table, written as a header CSV (overwriting any previous
    export) and read back."""
    path = stable_path(spark, f"exports/{tables.input_fingerprint(spark, tables_dir)}/players")
    store.write_players(features.player_index(pipeline.cleaned_history(spark, tables_dir)), path)
    return store.read_players(spark, path)


def head_to_head_feature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored head-to-head of every cleaned match."""
    return features.head_to_head_feature(pipeline.cleaned_history(spark, tables_dir))


def _release(spark: SparkSession, tables_dir: str) -> serving.Release:
    """The published clean, players and model tables of these inputs. They are
    published on first use; later jobs load them."""
    root = stable_path(spark, f"releases/{code_fingerprint()}-{tables.input_fingerprint(spark, tables_dir)}")
    path, finished = serving.find_release(spark, root)
    if finished:
        return serving.load_release(spark, path)
    return serving.publish_model_tables(spark, pipeline.staged_history(spark, tables_dir),
                                        tables.read_surface_lookup(spark, tables_dir), path)


def head_to_head_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where matches without a surface change the head-to-head of a pair."""
    mt = _release(spark, tables_dir)
    return features.head_to_head_drift(mt.clean, mt.players, mt.model)


def matchup_hash(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exported winner-loser hash of every cleaned match."""
    clean = pipeline.cleaned_history(spark, tables_dir)
    return features.matchup_hash(clean, features.player_index(clean))


def prepare_model_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model table, published with the players and surfaces tables and
    read back."""
    return _release(spark, tables_dir).model


def player_perspective(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every model row from both players' side."""
    return features.player_perspective(_release(spark, tables_dir).model).drop(
        "own_total_wins")


def lookup_total_wins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The win total the stats lookup reports for each player with model rows."""
    return stats.lookup_total_wins(_release(spark, tables_dir).model)


def nemesis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each player's nemesis and its score."""
    mt = _release(spark, tables_dir)
    return stats.nemesis(mt.model, mt.players)


def favorite_surface(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each winning player's favourite surface."""
    mt = _release(spark, tables_dir)
    return stats.favorite_surface(mt.model, mt.players)


def player_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every player's total wins, nemesis and favourite surface."""
    mt = _release(spark, tables_dir)
    return stats.player_stats(mt.model, mt.players)


# ---------------------------------------------------------------- requests



def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests.parse_api_requests(tables.read_api_requests(spark, tables_dir))


def _stored_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The parsed requests, written first: joins on their fields would otherwise
    parse each body again for every condition."""
    return stage(_parsed(spark, tables_dir), "parsed-requests")


def parse_api_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every API call with its JSON body parsed into typed request fields;
    calls with an invalid body are also written to a quarantine table."""
    parsed = _parsed(spark, tables_dir)
    invalid = requests.distinct_lines(tables.read_api_requests(spark, tables_dir)).join(
        parsed.filter(~F.col("valid")).select("request_id", "error"), "request_id")
    invalid.write.parquet(scratch_path(spark, "quarantine/api_requests"))
    return parsed


def validate_player_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every requested name checked with the web form's rule."""
    return requests.validate_player_names(_parsed(spark, tables_dir))


def format_player_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every requested name formatted as the web form sends it."""
    return requests.format_player_names(_parsed(spark, tables_dir))


def resolve_player(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested names resolved to player ids."""
    players = _release(spark, tables_dir).players
    return requests.resolve_player(_stored_requests(spark, tables_dir), players)


def resolve_surface(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested court surfaces resolved to surface ids."""
    return requests.resolve_surface(_parsed(spark, tables_dir))


def head_to_head_pair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request-time head-to-head of every resolved prediction request."""
    mt = _release(spark, tables_dir)
    return requests.head_to_head_pair(_stored_requests(spark, tables_dir), mt.players, mt.model)


def matchup_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model rows between the two players of every resolved prediction request."""
    mt = _release(spark, tables_dir)
    return requests.matchup_history(_stored_requests(spark, tables_dir), mt.players, mt.model)


def answer_stats_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The API's answer to every logged player-stats request, from the
    published players and model tables."""
    release = _release(spark, tables_dir)
    by_id = stats.player_stats_by_id(release.model, release.players)
    return requests.answer_stats_requests(_parsed(spark, tables_dir), release.players, by_id)


def suggest_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The web app's five suggestions for every typed search term."""
    players = _release(spark, tables_dir).players
    return search.suggest_players(tables.read_player_searches(spark, tables_dir), players)


def top_searched_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most suggested players of every week."""
    players = _release(spark, tables_dir).players
    searches = tables.read_player_searches(spark, tables_dir)
    return search.top_searched_players(searches, search.suggest_players(searches, players))


def write_request_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log records of proxied requests, written as day-partitioned gzip JSON
    lines and read back."""
    path = scratch_path(spark, "request_log")
    log_store.write_log(request_log.log_records(tables.read_api_requests(spark, tables_dir)), path)
    return log_store.read_log(spark, path)


RETENTION_AS_OF = "2026-03-31"


def retain_request_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log records of the last 14 days as of 2026-03-31, copied into a new
    log table without the expired day folders."""
    path = scratch_path(spark, "request_log")
    log_store.write_log(request_log.log_records(tables.read_api_requests(spark, tables_dir)), path)
    kept = scratch_path(spark, "request_log_retained")
    log_store.retain_log(spark, path, kept, datetime.date.fromisoformat(RETENTION_AS_OF))
    return log_store.read_log(spark, kept).select("request_id", "log_date")


def daily_endpoint_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, errors, timeouts and mean response time per day and endpoint."""
    return request_log.daily_endpoint_summary(
        request_log.log_records(tables.read_api_requests(spark, tables_dir)))


def endpoint_latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and p95 response time per day and endpoint."""
    return request_log.endpoint_latency_quantiles(
        request_log.log_records(tables.read_api_requests(spark, tables_dir)))


def daily_distinct_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct clients and browsers per day."""
    return request_log.daily_distinct_clients(tables.read_api_requests(spark, tables_dir))


def reuse_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Browser requests the answer cache would have served, and from which request."""
    return cache.reuse_answers(tables.read_api_requests(spark, tables_dir))


def admit_ttl_counter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Admission by the proxy's per-client, per-path expiring counter."""
    return limiters.admit_ttl_counter(tables.read_api_requests(spark, tables_dir))


def admit_sliding_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Admission by the browser's per-endpoint sliding-window limiter."""
    return limiters.admit_sliding_log(tables.read_api_requests(spark, tables_dir))


def limiter_rejection_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests and rejections by each limiter per client and day."""
    return limiters.limiter_rejection_summary(tables.read_api_requests(spark, tables_dir))


# ---------------------------------------------------------------- pages and ingestion


# The tour menu, where a crawl starts.
MENU_URL = "https://results.example.test/tennis/"


def filter_result_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fetched result page with the reason it was rejected (null when accepted)."""
    return pages.page_verdicts(pages.parse_result_pages(tables.read_result_pages(spark, tables_dir), with_matches=False))


def extract_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One raw match row per match element of every accepted result page."""
    return pages.page_matches(pages.parse_result_pages(tables.read_result_pages(spark, tables_dir)))


def discover_archive_links(spark: SparkSession, tables_dir: str, menu_url: str = MENU_URL) -> DataFrame:
    """Tournament archive links of the tour menu page, in menu order."""
    return pages.discover_archive_links(tables.read_archive_pages(spark, tables_dir), menu_url)


def discover_season_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Season result links of every tournament archive page."""
    return pages.discover_season_links(tables.read_archive_pages(spark, tables_dir))


def limit_crawl_scope(spark: SparkSession, tables_dir: str, menu_url: str = MENU_URL) -> DataFrame:
    """The crawl scope: first 20 tournaments of the menu, first 3 seasons each."""
    archive_pages = tables.read_archive_pages(spark, tables_dir)
    links = pages.discover_archive_links(archive_pages, menu_url)
    return pages.limit_crawl_scope(links, archive_pages, pages.discover_season_links(archive_pages))


def _seeded_store(spark: SparkSession, tables_dir: str):
    root = scratch_path(spark, "match_store")
    raw = tables.read_raw_matches(spark, tables_dir)
    ingest.seed_store_from_raw(spark, raw, f"{root}/matches", f"{root}/quarantine")
    return root, ingest.next_seq_base(raw)


def ingest_result_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matches appended to the stored history from the fetched result pages."""
    root, base = _seeded_store(spark, tables_dir)
    result = ingest.ingest_result_pages(spark, tables.read_result_pages(spark, tables_dir),
                                        f"{root}/matches", f"{root}/quarantine", base)
    return result.appended


def refresh_player_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full refresh: ingest the fetched pages into the stored history, rewrite
    the clean, players and model tables together, and report every player's
    statistics from the stored tables."""
    root, base = _seeded_store(spark, tables_dir)
    ingest.ingest_result_pages(spark, tables.read_result_pages(spark, tables_dir),
                               f"{root}/matches", f"{root}/quarantine", base)
    history = store.read_match_store(spark, f"{root}/matches")
    release = serving.publish_model_tables(
        spark, history, tables.read_surface_lookup(spark, tables_dir), f"{root}/release")
    return stats.player_stats(release.model, release.players)


def read_model_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exported players table as the web app loads it."""
    path = scratch_path(spark, "players")
    store.write_players(_release(spark, tables_dir).players, path)
    return serving.web_players(store.read_players(spark, path))


# ---------------------------------------------------------------- forest


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six-number feature vector and label of every model row."""
    return model.assemble_features(_release(spark, tables_dir).model)


def split_train_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeatable 80/20 train/test assignment of every model row."""
    return model.split_train_test(_release(spark, tables_dir).model)


def balance_class_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class weights that make both classes count equally."""
    return model.class_weights(_release(spark, tables_dir).model)


def train_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit (or load) and save the 500-tree matchup forest; summary row."""
    return forest.train_summary(spark, forest.ensure_release(spark, tables_dir), model.NUM_TREES)


def holdout_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy of the saved forest on its held-out rows (optimistic)."""
    return forest.holdout(spark, forest.ensure_release(spark, tables_dir))


def feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Importance of each of the six features in the saved forest."""
    release = forest.ensure_release(spark, tables_dir)
    return spark.createDataFrame(model.part_importances(release.parts),
                                 "position int, feature string, importance double")


def predict_matchups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved-forest predictions for every (player1, player2, surface) of the model table."""
    release = forest.ensure_release(spark, tables_dir)
    matchups = release.model_rows.select("player1_id", "player2_id", "surface_id").distinct()
    return model.predict_matchups_parts(release.parts, matchups, release.players, release.model_rows,
                                        release.scratch(spark, "matchups"))


def answer_prediction_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The API's answer to every logged winner-prediction request."""
    release = forest.ensure_release(spark, tables_dir)
    return forest.answer_prediction_requests(_stored_requests(spark, tables_dir), release)


def player_surface_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matches, wins, losses and win rate of every player on every surface."""
    mt = _release(spark, tables_dir)
    return stats.player_surface_records(mt.model, mt.players)


def quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected raw rows, result pages and request bodies by reason for each
    ingest run, to watch the quality of scraping."""
    raw = matches.drop_malformed_matches(tables.read_raw_matches(spark, tables_dir))
    judged = (raw.select(F.lit("raw_matches").alias("source"), F.col("seq").alias("id"), "reason")
              .unionByName(filter_result_pages(spark, tables_dir).select(
                  F.lit("result_pages").alias("source"), F.col("page_seq").alias("id"), "reason"))
              .unionByName(_parsed(spark, tables_dir).select(
                  F.lit("api_requests").alias("source"), F.col("request_id").alias("id"), F.col("error").alias("reason"))))
    runs = spark.read.parquet(tables.table_path(tables_dir, "ingest_runs"))
    last_ids = F.array(*[F.struct(F.lit(source).alias("source"), F.col(column).alias("last_id")) for source, column in (
        ("raw_matches", "last_seq"), ("result_pages", "last_page_seq"), ("api_requests", "last_request_id"))])
    return reports.quarantine_summary(judged, runs.select("run_id", F.inline(last_ids)))


# ---------------------------------------------------------------- analysis


def trace_raw_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each stored raw row reaches the model table, or which step removed it."""
    return lineage.trace_raw_matches(tables.read_raw_matches(spark, tables_dir), _release(spark, tables_dir).clean)


def past_only_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Win totals and head-to-head of every model row as they stood before the match."""
    release = _release(spark, tables_dir)
    return past_features.past_only_features(release.clean, release.players)


def _backtest(spark: SparkSession, tables_dir: str) -> backtest.Backtest:
    """The backtest of these inputs; the first job that needs it runs and saves it."""
    root = stable_path(spark, f"backtests/{code_fingerprint()}-{tables.input_fingerprint(spark, tables_dir)}")
    path, finished = serving.find_release(spark, root, "scores")
    return backtest.load_backtest(spark, path) if finished else backtest.run_backtest(past_only_features(spark, tables_dir), path)


def backtest_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many winners of the latest seasons a forest fitted on earlier ones names."""
    return backtest.season_accuracy(_backtest(spark, tables_dir))


def calibrated_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chances to win in the latest season that match how often players with such
    scores won in the seasons before."""
    return backtest.calibrated_predictions(_backtest(spark, tables_dir))


def requests_after_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The search that came before each player-stats request, to judge the search box."""
    return visits.requests_after_search(_stored_requests(spark, tables_dir), tables.read_player_searches(spark, tables_dir),
                                        _release(spark, tables_dir).players)


def match_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each version of a match on refetched pages, and how long it stood."""
    fetched = tables.read_result_pages(spark, tables_dir).select("page_seq", "fetched_at")
    return revisions.match_revisions(extract_matches(spark, tables_dir).join(fetched, "page_seq"))


def requests_in_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests in progress while their endpoint kept failing."""
    return visits.requests_in_outages(tables.read_api_requests(spark, tables_dir))


def players_searched_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every player, the others that the same browsers look up."""
    parsed = _stored_requests(spark, tables_dir)
    found = requests.resolve_player(parsed, _release(spark, tables_dir).players).select("request_id", "player_id")
    return visits.players_searched_together(parsed.select("request_id", "browser_id").join(found, "request_id").select("browser_id", "player_id"))


def returning_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, how many clients come back within a week, from stored daily
    summaries. A new batch of the log only adds summaries of its own days."""
    path = scratch_path(spark, "client_summaries")
    visits.summarise_clients(tables.read_api_requests(spark, tables_dir)).write.mode("append").parquet(path)
    return visits.returning_clients(spark.read.parquet(path))


def win_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every player's longest and current run of wins without a loss."""
    release = _release(spark, tables_dir)
    return rivalries.win_streaks(release.clean, release.players)


def dominance_cycles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of three players where each leads the next."""
    release = _release(spark, tables_dir)
    return rivalries.dominance_cycles(rivalries.pair_results(release.clean, release.players))


def expected_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who would probably win between requested players who never met."""
    release = _release(spark, tables_dir)
    pairs = stage(rivalries.pair_results(release.clean, release.players), "pair-results")
    asked = requests.resolved_predictions(_stored_requests(spark, tables_dir), release.players)
    return rivalries.expected_results(asked, pairs, rivalries.player_strengths(pairs, release.players))


def rate_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every player's rating by whom they beat."""
    release = _release(spark, tables_dir)
    return ratings.rate_players(release.clean, release.players)


def crawl_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which listed seasons have their result pages, to plan the next crawl."""
    fetched = tables.read_result_pages(spark, tables_dir).select("page_seq", "fetched_at")
    return crawl.crawl_backlog(discover_season_links(spark, tables_dir),
                               filter_result_pages(spark, tables_dir).join(fetched, "page_seq"))


def correct_player_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The player most likely meant by each requested name that matches none."""
    players = _release(spark, tables_dir).players
    return spellings.correct_player_names(requests.resolve_player(_stored_requests(spark, tables_dir), players), players)


def unify_player_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of players over all spellings of their names."""
    release = _release(spark, tables_dir)
    return spellings.unify_player_records(release.clean, release.players)


def correction_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Players whose statistics would change if later copies of a match corrected the first."""
    corrected = pipeline.model_tables(spark, tables_dir, stage(
        matches.corrected_history(tables.read_raw_matches(spark, tables_dir)), "corrected-history"))
    return stats.changed_stats(player_stats(spark, tables_dir), stats.player_stats(corrected.model, corrected.players), "corrected_")


def stats_changes_by_run(spark: SparkSession, tables_dir: str, state_path: str | None = None) -> DataFrame:
    """Whose statistics each nightly load changed. The state after the last run is
    stored in ``state_path`` (a new folder by default); the next load compares its
    statistics with it by ``stats_changes.changes_of_load``."""
    runs = spark.read.parquet(tables.table_path(tables_dir, "ingest_runs"))
    changes = stage(stats_changes.changes_by_run(pipeline.match_history(spark, tables_dir),
                                                 tables.read_surface_lookup(spark, tables_dir), runs), "stats-changes")
    stats_changes.state_after(changes).write.parquet(state_path or scratch_path(spark, "stats-state"))
    return changes
