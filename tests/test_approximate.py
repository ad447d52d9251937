"""Approximate reports checked against exact counts within their stated error."""

from matchframe.plans import jobs
from matchframe.plans import history_sql, request_sql
from tests.compare import duck


def test_daily_distinct_clients_within_five_percent(spark, medium_dir):
    exact = dict((d, (c, b)) for d, c, b in duck(medium_dir).execute(
        "SELECT CAST(received_at AS DATE), count(DISTINCT client_ip), count(DISTINCT browser_id) "
        "FROM api_requests GROUP BY 1").fetchall())
    got = {r.day: (r.clients, r.browsers) for r in jobs.daily_distinct_clients(spark, medium_dir).collect()}
    assert set(got) == set(exact)
    for day, (clients, browsers) in got.items():
        c, b = exact[day]
        assert abs(clients - c) <= 0.05 * c and abs(browsers - b) <= 0.05 * max(b, 1)


def test_approx_season_players_within_five_percent(spark, medium_dir):
    exact = {y: (m, p) for y, m, p in duck(medium_dir).execute(
        f"WITH {history_sql._CLEAN} SELECT match_year, count(*), "
        "(SELECT count(DISTINCT x) FROM (SELECT player1 AS x FROM clean c2 WHERE c2.match_year = c.match_year "
        "UNION ALL SELECT player2 FROM clean c2 WHERE c2.match_year = c.match_year)) FROM clean c GROUP BY 1"
    ).fetchall()}
    got = {r.match_year: (r.matches, r.players) for r in jobs.approx_season_players(spark, medium_dir).collect()}
    assert set(got) == set(exact)
    for year, (matches, players) in got.items():
        assert matches == exact[year][0] and abs(players - exact[year][1]) <= 0.05 * exact[year][1]


def test_latency_quantiles_rank_within_one_percent(spark, medium_dir):
    con = duck(medium_dir)
    values = {}
    for log_date, segment, ms in con.execute(
            f"WITH {request_sql._LOG} SELECT log_date, path_segment, response_time_ms FROM log "
            "WHERE response_time_ms IS NOT NULL").fetchall():
        values.setdefault((log_date, segment), []).append(ms)
    got = jobs.endpoint_latency_quantiles(spark, medium_dir).collect()
    assert len(got) == len(values)
    for r in got:
        group = sorted(values[(r.log_date, r.path_segment)])
        n = len(group)
        assert r.requests == n
        for q, v in ((0.5, r.p50_ms), (0.95, r.p95_ms)):
            lo = sum(1 for x in group if x < v)
            hi = sum(1 for x in group if x <= v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1
