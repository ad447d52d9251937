"""Plain SQL statements of what the request-side jobs compute, for DuckDB
over the input tables registered as views under their own names.

They restate each rule directly (JSON functions, correlated lookups, a
recursive walk for the limiters) so the tests can compare the distributed
jobs against an independent formulation.
"""

from matchframe.plans.history_sql import _PY_WS, _STATS

# JavaScript white space (trim and regex \s), as an RE2 character class body.
_JS_WS = r"\t\n\x0B\f\r \x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}"

_PARSED = """
calls AS (
  SELECT DISTINCT * FROM api_requests
  WHERE method = 'POST' AND path IN ('/predict_winner', '/lookup_player_stats')
), typed AS (
  SELECT *, substr(path, 2) AS endpoint,
         coalesce(json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT', false) AS is_obj,
         CASE WHEN json_valid(body) THEN body END AS jb
  FROM calls
), fields AS (
  SELECT *,
    CASE WHEN is_obj AND json_type(jb, '$.player') = 'VARCHAR' THEN json_extract_string(jb, '$.player') END AS f_player,
    CASE WHEN is_obj AND json_type(jb, '$.player1') = 'VARCHAR' THEN json_extract_string(jb, '$.player1') END AS f_player1,
    CASE WHEN is_obj AND json_type(jb, '$.player2') = 'VARCHAR' THEN json_extract_string(jb, '$.player2') END AS f_player2,
    CASE WHEN is_obj AND json_type(jb, '$.court_surface') = 'VARCHAR' THEN json_extract_string(jb, '$.court_surface') END AS f_surface
  FROM typed
), checked AS (
  SELECT *, CASE WHEN endpoint = 'predict_winner'
                 THEN f_player1 IS NOT NULL AND f_player2 IS NOT NULL AND f_surface IS NOT NULL
                 ELSE f_player IS NOT NULL END AS valid
  FROM fields
), parsed AS (
  SELECT request_id, received_at, client_ip, browser_id, endpoint,
         CASE WHEN valid AND endpoint = 'lookup_player_stats' THEN f_player END AS player,
         CASE WHEN valid AND endpoint = 'predict_winner' THEN f_player1 END AS player1,
         CASE WHEN valid AND endpoint = 'predict_winner' THEN f_player2 END AS player2,
         CASE WHEN valid AND endpoint = 'predict_winner' THEN f_surface END AS court_surface,
         valid, CASE WHEN NOT valid THEN 'invalid_request' END AS error
  FROM checked
), names AS (
  SELECT request_id, 'player' AS field, player AS name FROM parsed WHERE player IS NOT NULL
  UNION ALL SELECT request_id, 'player1', player1 FROM parsed WHERE player1 IS NOT NULL
  UNION ALL SELECT request_id, 'player2', player2 FROM parsed WHERE player2 IS NOT NULL
)"""

# API calls with their JSON bodies parsed into typed fields.
PARSE_API_REQUESTS_SQL = f"WITH {_PARSED}\nSELECT * FROM parsed"

# The web form's name rule applied to every requested name.
VALIDATE_PLAYER_NAMES_SQL = f"""WITH {_PARSED}
SELECT request_id, field, name,
       length(regexp_replace(name, '^[{_JS_WS}]+|[{_JS_WS}]+$', '', 'g')) >= 3
       AND contains(name, ' ')
       AND regexp_full_match(name, '[A-Za-z{_JS_WS}.-]*') AS valid
FROM names"""

# Requested surfaces resolved to ids.
RESOLVE_SURFACE_SQL = f"""WITH {_PARSED}
SELECT request_id,
       CASE court_surface WHEN 'Hard Court' THEN 1 WHEN 'Clay' THEN 2 WHEN 'Grass' THEN 3 END AS surface_id,
       CASE WHEN court_surface NOT IN ('Hard Court', 'Clay', 'Grass')
            THEN 'No match found for ''' || court_surface || '''. Please check spelling and input format.'
       END AS error
FROM parsed WHERE endpoint = 'predict_winner' AND valid"""

_RESOLVED = _STATS + "," + _PARSED + f""",
name_index AS (
  SELECT lower(regexp_replace(player, '^{_PY_WS}+|{_PY_WS}+$', '', 'g')) AS norm,
         min(player_id) AS player_id
  FROM players GROUP BY 1
), resolved AS (
  SELECT n.request_id, n.field, n.name, i.player_id,
         CASE WHEN i.player_id IS NULL
              THEN 'No match found for ''' || n.name || '''. Please check spelling and input format.' END AS error
  FROM names n
  LEFT JOIN name_index i ON i.norm = lower(regexp_replace(n.name, '^{_PY_WS}+|{_PY_WS}+$', '', 'g'))
)"""

# Requested names resolved to player ids.
RESOLVE_PLAYER_SQL = f"WITH {_RESOLVED}\nSELECT * FROM resolved"

# The stats lookup's answer to every logged player-stats request.
ANSWER_STATS_REQUESTS_SQL = f"""WITH {_RESOLVED}
SELECT p.request_id,
       CASE WHEN NOT p.valid THEN 422 WHEN r.player_id IS NULL THEN 400 ELSE 200 END AS status,
       CASE WHEN NOT p.valid THEN NULL WHEN r.player_id IS NULL THEN r.error
            ELSE 'Total Wins: ' || coalesce(CAST(t.own_total AS VARCHAR), 'None')
                 || chr(10) || chr(10) || repeat(' ', 20) || 'Nemesis: ' || coalesce(o.player, 'None')
                 || chr(10) || chr(10) || repeat(' ', 20) || 'Favorite Surface: '
                 || coalesce(CASE f.surface_id WHEN 1 THEN 'Hard Court' WHEN 2 THEN 'Clay'
                                               WHEN 3 THEN 'Grass' END, 'None') END AS answer
FROM parsed p
LEFT JOIN resolved r ON r.request_id = p.request_id AND r.field = 'player'
LEFT JOIN first_total t ON t.player_id = r.player_id
LEFT JOIN rival v ON v.player_id = r.player_id
LEFT JOIN players o ON o.player_id = v.opponent_id
LEFT JOIN fav f ON f.player_id = r.player_id
WHERE p.endpoint = 'lookup_player_stats'"""

# Request-time head-to-head and meetings of every resolved prediction request.
HEAD_TO_HEAD_PAIR_SQL = f"""WITH {_RESOLVED}, pairs AS (
  SELECT a.request_id, a.player_id AS player1_id, b.player_id AS player2_id
  FROM resolved a JOIN resolved b ON a.request_id = b.request_id
  WHERE a.field = 'player1' AND b.field = 'player2' AND a.player_id IS NOT NULL AND b.player_id IS NOT NULL
)
SELECT p.request_id, p.player1_id, p.player2_id,
  (SELECT count(*) FILTER (WHERE m.player1_id = p.player1_id AND m.player2_id = p.player2_id AND m.target = 1)
        - count(*) FILTER (WHERE m.player1_id = p.player2_id AND m.player2_id = p.player1_id AND m.target = 1)
   FROM model m)::BIGINT AS head_to_head,
  (SELECT count(*) FROM model m
   WHERE (m.player1_id = p.player1_id AND m.player2_id = p.player2_id)
      OR (m.player1_id = p.player2_id AND m.player2_id = p.player1_id))::BIGINT AS meetings
FROM pairs p"""

# First five players (by id) whose trimmed, lower-cased name contains each term.
SUGGEST_PLAYERS_SQL = f"""WITH {_STATS}, names AS (
  SELECT player_id, regexp_replace(player, '^[{_JS_WS}]+|[{_JS_WS}]+$', '', 'g') AS player, total_wins
  FROM players
), hits AS (
  SELECT s.search_id, n.player, n.total_wins,
         row_number() OVER (PARTITION BY s.search_id ORDER BY n.player_id) AS rank
  FROM player_searches s JOIN names n ON contains(lower(n.player), lower(s.term))
  WHERE length(s.term) >= 2
)
SELECT search_id, rank, player, total_wins FROM hits WHERE rank <= 5"""

_LOG = """
log AS (
  SELECT request_id,
         CAST(received_at + to_milliseconds(coalesce(duration_ms, 0)) AS DATE) AS log_date,
         received_at + to_milliseconds(coalesce(duration_ms, 0)) AS logged_at,
         CASE WHEN status BETWEEN 200 AND 299 THEN 'info' ELSE 'error' END AS level,
         CASE WHEN status BETWEEN 200 AND 299 THEN 'API Request' ELSE 'API Error' END AS message,
         method, regexp_extract(path, '[^/]*$') AS path_segment, status,
         duration_ms AS response_time_ms, body AS request_body, user_agent, client_ip AS ip_address
  FROM (SELECT DISTINCT * FROM api_requests WHERE method = 'POST')
)"""

# Log records of proxied requests.
WRITE_REQUEST_LOG_SQL = f"WITH {_LOG}\nSELECT * FROM log"

# Records kept by 14-day retention as of 2026-03-31.
RETAIN_REQUEST_LOG_SQL = f"""WITH {_LOG}
SELECT request_id, log_date FROM log WHERE log_date > DATE '2026-03-31' - INTERVAL 14 DAY"""

# Requests, errors, timeouts and mean response time per day and endpoint.
DAILY_ENDPOINT_SUMMARY_SQL = f"""WITH {_LOG}
SELECT log_date, path_segment, count(*) AS requests,
       count(*) FILTER (WHERE level = 'error') AS errors,
       count(*) FILTER (WHERE status IS NULL) AS timeouts,
       avg(response_time_ms) AS mean_response_ms
FROM log GROUP BY log_date, path_segment"""

# The earliest earlier successful request with the same browser, path and body.
REUSE_ANSWERS_SQL = """WITH lines AS (
  SELECT DISTINCT * FROM api_requests
  WHERE method = 'POST' AND browser_id IS NOT NULL AND body IS NOT NULL
)
SELECT a.request_id, (
  SELECT b.request_id FROM lines b
  WHERE b.browser_id = a.browser_id AND b.path = a.path AND b.body = a.body AND b.status = 200
    AND (b.received_at < a.received_at OR (b.received_at = a.received_at AND b.request_id < a.request_id))
  ORDER BY b.received_at, b.request_id LIMIT 1) AS cached_from
FROM lines a"""

_LIMITER_INPUT = """
q AS (
  SELECT request_id, {key} AS k, epoch_us(received_at) AS t,
         row_number() OVER (PARTITION BY {key} ORDER BY received_at, request_id) AS i
  FROM (SELECT DISTINCT * FROM api_requests WHERE method = 'POST' {extra})
)"""

# The proxy's expiring counter, walked request by request per key.
ADMIT_TTL_COUNTER_SQL = "WITH RECURSIVE " + _LIMITER_INPUT.format(
    key="client_ip || chr(0) || path", extra="") + """,
s(k, i, n, last_t, admitted) AS (
  SELECT k, i, 1, t, true FROM q WHERE i = 1
  UNION ALL
  SELECT q.k, q.i,
         CASE WHEN q.t - s.last_t > 60000000 THEN 1 WHEN s.n <= 10 THEN s.n + 1 ELSE s.n END,
         CASE WHEN q.t - s.last_t > 60000000 OR s.n <= 10 THEN q.t ELSE s.last_t END,
         q.t - s.last_t > 60000000 OR s.n <= 10
  FROM s JOIN q ON q.k = s.k AND q.i = s.i + 1
)
SELECT q.request_id, s.admitted FROM s JOIN q ON q.k = s.k AND q.i = s.i"""

# The browser's sliding log, walked request by request per key.
ADMIT_SLIDING_LOG_SQL = "WITH RECURSIVE " + _LIMITER_INPUT.format(
    key="browser_id || chr(0) || path", extra="AND browser_id IS NOT NULL") + """,
s(k, i, recent, admitted) AS (
  SELECT k, i, [t], true FROM q WHERE i = 1
  UNION ALL
  SELECT q.k, q.i,
         CASE WHEN len(s.recent) < 10 OR q.t - s.recent[10] >= 60000000
              THEN list_prepend(q.t, s.recent)[1:10] ELSE s.recent END,
         len(s.recent) < 10 OR q.t - s.recent[10] >= 60000000
  FROM s JOIN q ON q.k = s.k AND q.i = s.i + 1
)
SELECT q.request_id, s.admitted FROM s JOIN q ON q.k = s.k AND q.i = s.i"""

# Model rows between the two players of every resolved prediction request.
MATCHUP_HISTORY_SQL = f"""WITH {_RESOLVED}, pairs AS (
  SELECT a.request_id, a.player_id AS a, b.player_id AS b
  FROM resolved a JOIN resolved b ON a.request_id = b.request_id
  WHERE a.field = 'player1' AND b.field = 'player2' AND a.player_id IS NOT NULL AND b.player_id IS NOT NULL
)
SELECT p.request_id, m.match_id, m.seq, m.player1_id, m.player2_id, m.target, m.surface_id
FROM pairs p JOIN model m
  ON (m.player1_id = p.a AND m.player2_id = p.b) OR (m.player1_id = p.b AND m.player2_id = p.a)"""

# The ten most suggested players of every Monday-starting week.
TOP_SEARCHED_PLAYERS_SQL = SUGGEST_PLAYERS_SQL.replace(
    "SELECT search_id, rank, player, total_wins FROM hits WHERE rank <= 5",
    """, weekly AS (
  SELECT CAST(date_trunc('week', s.typed_at) AS DATE) AS week_start, h.player, count(*) AS suggestions
  FROM hits h JOIN player_searches s ON s.search_id = h.search_id WHERE h.rank <= 5
  GROUP BY 1, 2
)
SELECT week_start, rank, player, suggestions FROM (
  SELECT *, row_number() OVER (PARTITION BY week_start ORDER BY suggestions DESC, player) AS rank FROM weekly)
WHERE rank <= 10""")

# Requests and rejections by each limiter per client and day.
LIMITER_REJECTION_SUMMARY_SQL = ("WITH RECURSIVE " + _LIMITER_INPUT.format(
    key="client_ip || chr(0) || path", extra="") + """,
s(k, i, n, last_t, admitted) AS (
  SELECT k, i, 1, t, true FROM q WHERE i = 1
  UNION ALL
  SELECT q.k, q.i,
         CASE WHEN q.t - s.last_t > 60000000 THEN 1 WHEN s.n <= 10 THEN s.n + 1 ELSE s.n END,
         CASE WHEN q.t - s.last_t > 60000000 OR s.n <= 10 THEN q.t ELSE s.last_t END,
         q.t - s.last_t > 60000000 OR s.n <= 10
  FROM s JOIN q ON q.k = s.k AND q.i = s.i + 1
), ttl AS (SELECT q.request_id, s.admitted FROM s JOIN q ON q.k = s.k AND q.i = s.i),
q2 AS (
  SELECT request_id, browser_id || chr(0) || path AS k, epoch_us(received_at) AS t,
         row_number() OVER (PARTITION BY browser_id, path ORDER BY received_at, request_id) AS i
  FROM (SELECT DISTINCT * FROM api_requests WHERE method = 'POST' AND browser_id IS NOT NULL)
), s2(k, i, recent, admitted) AS (
  SELECT k, i, [t], true FROM q2 WHERE i = 1
  UNION ALL
  SELECT q2.k, q2.i,
         CASE WHEN len(s2.recent) < 10 OR q2.t - s2.recent[10] >= 60000000
              THEN list_prepend(q2.t, s2.recent)[1:10] ELSE s2.recent END,
         len(s2.recent) < 10 OR q2.t - s2.recent[10] >= 60000000
  FROM s2 JOIN q2 ON q2.k = s2.k AND q2.i = s2.i + 1
), sliding AS (SELECT q2.request_id, s2.admitted FROM s2 JOIN q2 ON q2.k = s2.k AND q2.i = s2.i)
SELECT l.client_ip, CAST(l.received_at AS DATE) AS day, count(*) AS requests,
       count(*) FILTER (WHERE NOT t.admitted) AS ttl_rejected,
       count(*) FILTER (WHERE NOT sl.admitted) AS sliding_rejected
FROM (SELECT DISTINCT * FROM api_requests WHERE method = 'POST') l
LEFT JOIN ttl t ON t.request_id = l.request_id
LEFT JOIN sliding sl ON sl.request_id = l.request_id
GROUP BY 1, 2""")
