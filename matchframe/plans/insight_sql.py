"""Plain SQL statements of the jobs on visits and rivalries, for DuckDB over the
input tables registered as views under their own names. They compare rows with
each other directly, where the jobs avoid it.
"""

from matchframe.plans.history_sql import _MODEL, PLAYER_STATS_SQL
from matchframe.plans.request_sql import _RESOLVED, SUGGEST_PLAYERS_SQL

_NORM = r"lower(trim({}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)))"

# Each browser's last search before a player-stats request.
REQUESTS_AFTER_SEARCH_SQL = f"""WITH {_RESOLVED}, suggested AS (
  SELECT * FROM ({SUGGEST_PLAYERS_SQL})
), before AS (
  SELECT p.request_id, p.player, s.search_id, s.typed_at, s.term,
         row_number() OVER (PARTITION BY p.request_id ORDER BY s.typed_at DESC NULLS LAST, s.search_id DESC) AS n
  FROM parsed p LEFT JOIN player_searches s ON s.browser_id = p.browser_id AND s.typed_at <= p.received_at
  WHERE p.endpoint = 'lookup_player_stats' AND p.browser_id IS NOT NULL
)
SELECT b.request_id, b.search_id, b.typed_at, b.term,
       (SELECT min(g.rank) FROM suggested g WHERE g.search_id = b.search_id AND {_NORM.format('g.player')} = {_NORM.format('b.player')}) AS suggested_rank
FROM before b WHERE n = 1"""

# Requests in progress while their path kept failing.
REQUESTS_IN_OUTAGES_SQL = """WITH lines AS (
  SELECT DISTINCT request_id, path, client_ip, received_at, coalesce(status >= 500, true) AS failed,
         received_at + to_milliseconds(greatest(coalesce(duration_ms, 0), 0)) AS ended_at
  FROM api_requests
), failures AS (
  SELECT *, coalesce(received_at - lag(received_at) OVER w > INTERVAL 5 MINUTE, true) AS begins
  FROM lines WHERE failed WINDOW w AS (PARTITION BY path ORDER BY received_at)
), numbered AS (
  SELECT *, sum(begins::INT) OVER (PARTITION BY path ORDER BY received_at) AS outage FROM failures
), outages AS (
  SELECT path, min(received_at) AS outage_start, max(received_at) AS outage_end
  FROM numbered GROUP BY path, outage HAVING count(*) >= 3
)
SELECT l.request_id, o.outage_start, o.outage_end, l.path, l.client_ip, l.failed
FROM lines l JOIN outages o ON o.path = l.path AND l.received_at <= o.outage_end AND l.ended_at >= o.outage_start"""

# For each player the five others that most of the same browsers look up.
PLAYERS_SEARCHED_TOGETHER_SQL = f"""WITH {_RESOLVED}, lookups AS (
  SELECT DISTINCT p.browser_id, r.player_id FROM resolved r JOIN parsed p USING (request_id)
  WHERE r.player_id IS NOT NULL AND p.browser_id IS NOT NULL
), seen AS (
  SELECT player_id, count(*) AS n FROM lookups GROUP BY player_id
), pairs AS (
  SELECT a.player_id, b.player_id AS other_id, count(*) AS browsers
  FROM lookups a JOIN lookups b ON a.browser_id = b.browser_id AND a.player_id <> b.player_id GROUP BY ALL HAVING count(*) >= 3
), shares AS (
  SELECT p.*, p.browsers / (s.n + o.n - p.browsers) AS share
  FROM pairs p JOIN seen s ON s.player_id = p.player_id JOIN seen o ON o.player_id = p.other_id
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY share DESC, browsers DESC, other_id) AS rank FROM shares
)
SELECT player_id, rank, other_id, browsers, share FROM ranked WHERE rank <= 5"""

# Distinct clients by day, and those with a line in the next seven days.
RETURNING_CLIENTS_SQL = """WITH days AS (SELECT DISTINCT client_ip, CAST(received_at AS DATE) AS day FROM api_requests)
SELECT day, count(*) AS clients, count(*) FILTER (WHERE EXISTS (
         SELECT 1 FROM days l WHERE l.client_ip = d.client_ip AND l.day > d.day AND l.day <= d.day + 7)) AS returning
FROM days d GROUP BY day"""

# Longest and current run of match days without a loss.
WIN_STREAKS_SQL = f"""WITH {_MODEL}, dated AS (
  SELECT winner, loser, CASE WHEN regexp_matches(match_date, '^[0-9]{{4}}-[0-9]{{2}}\\.[0-9]{{2}}')
    THEN TRY_CAST(substr(match_date, 1, 4) || '-' || substr(match_date, 9, 2) || '-' || substr(match_date, 6, 2) AS DATE) END AS day
  FROM clean
), days AS (
  SELECT player, day, sum(won) AS wins, min(won) = 0 AS lost
  FROM (SELECT winner AS player, day, 1 AS won FROM dated UNION ALL SELECT loser, day, 0 FROM dated) WHERE day IS NOT NULL GROUP BY ALL
), runs AS (
  SELECT d.player, count(l.day) AS losses, d.day, d.wins FROM days d LEFT JOIN days l ON l.player = d.player AND l.lost AND l.day < d.day
  WHERE NOT d.lost GROUP BY ALL
), streaks AS (
  SELECT player, losses, sum(wins) AS wins, min(day) AS first_day, max(day) AS last_day FROM runs GROUP BY ALL
), best AS (
  SELECT *, row_number() OVER (PARTITION BY player ORDER BY wins DESC, first_day) AS n FROM streaks
)
SELECT p.player_id, p.player, coalesce(b.wins, 0)::BIGINT AS longest_wins, b.first_day, b.last_day,
       coalesce((SELECT s.wins FROM streaks s WHERE s.player = p.player
                 AND s.last_day = (SELECT max(day) FROM days d WHERE d.player = p.player)), 0)::BIGINT AS current_wins
FROM players p LEFT JOIN best b ON b.player = p.player AND b.n = 1"""

# Players of whom a leads b, b leads c and c leads a.
DOMINANCE_CYCLES_SQL = f"""WITH {_MODEL}, met AS (
  SELECT w.player_id AS winner_id, l.player_id AS loser_id, count(*) AS wins
  FROM clean c JOIN players w ON w.player = c.winner JOIN players l ON l.player = c.loser WHERE c.winner <> c.loser GROUP BY ALL
), leads AS (
  SELECT a.winner_id AS x, a.loser_id AS y, a.wins - coalesce(b.wins, 0) AS lead, a.wins + coalesce(b.wins, 0) AS matches
  FROM met a LEFT JOIN met b ON b.winner_id = a.loser_id AND b.loser_id = a.winner_id WHERE a.wins > coalesce(b.wins, 0)
)
SELECT p.x AS a_id, q.x AS b_id, r.x AS c_id, p.matches + q.matches + r.matches AS matches, least(p.lead, q.lead, r.lead) AS smallest_lead
FROM leads p JOIN leads q ON q.x = p.y JOIN leads r ON r.x = q.y AND r.y = p.x WHERE p.x < q.x AND p.x < r.x"""

# Players whose statistics change when the last copy of a match corrects the first.
_FIRST_COPIES = "FROM (SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY seq) AS rn FROM match_rows)"
_CORRECTED_COPIES = """FROM (SELECT * REPLACE (
    last(player1) OVER w AS player1, last(player2) OVER w AS player2, last(winner) OVER w AS winner, last(loser) OVER w AS loser),
    row_number() OVER w AS rn FROM match_rows
  WINDOW w AS (PARTITION BY match_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING))"""
CORRECTION_IMPACT_SQL = f"""WITH stored AS ({PLAYER_STATS_SQL}), corrected AS ({PLAYER_STATS_SQL.replace(_FIRST_COPIES, _CORRECTED_COPIES)})
SELECT coalesce(s.player, c.player) AS player, s.total_wins, c.total_wins AS corrected_total_wins, s.nemesis, c.nemesis AS corrected_nemesis,
       s.favorite_surface, c.favorite_surface AS corrected_favorite_surface
FROM stored s FULL JOIN corrected c ON c.player = s.player
WHERE s.player IS NULL OR c.player IS NULL OR (s.total_wins, s.nemesis, s.favorite_surface) IS DISTINCT FROM (c.total_wins, c.nemesis, c.favorite_surface)"""
