"""Plain SQL statements of the analysis jobs, for DuckDB over the input tables
registered as views under their own names; the tests compare the jobs with them.
"""

from matchframe.plans.history_sql import _MODEL, _PY_WS

# Whether each raw row reaches the model table, or the first step that removed it.
TRACE_RAW_MATCHES_SQL = f"""WITH {_MODEL}
SELECT j.seq, sha256(j.event_id || j.source_match_id || j.match_date) AS match_id,
       CASE WHEN j.reason IS NOT NULL THEN j.reason
            WHEN j.seq NOT IN (SELECT seq FROM history) THEN 'repeated'
            WHEN j.event_id IN (SELECT event_id FROM bad_titles) THEN 'yearless_event'
            WHEN j.seq NOT IN (SELECT seq FROM recent) THEN 'before_cutoff'
            WHEN j.seq NOT IN (SELECT seq FROM model) THEN 'no_surface'
            ELSE 'model_row' END AS fate
FROM judged j"""

# Each model row's features, counted over the matches of earlier days.
PAST_ONLY_FEATURES_SQL = f"""WITH {_MODEL}, dated AS (
  SELECT *, CASE WHEN regexp_matches(match_date, '^[0-9]{{4}}-[0-9]{{2}}\\.[0-9]{{2}}')
                 THEN TRY_CAST(substr(match_date, 1, 4) || '-' || substr(match_date, 9, 2) || '-' || substr(match_date, 6, 2) AS DATE)
            END AS match_day
  FROM targeted
), days AS (
  SELECT DISTINCT player, match_day FROM (SELECT player1 AS player, match_day FROM dated UNION ALL SELECT player2, match_day FROM dated)
), wins AS (
  SELECT d.player, d.match_day, count(w.match_id) AS n
  FROM days d LEFT JOIN dated w ON w.winner = d.player AND w.match_day < d.match_day GROUP BY ALL
), leads AS (
  SELECT a.match_id, count(b.match_id) FILTER (WHERE b.player1 = a.player1 AND b.player2 = a.player2)
                     - count(b.match_id) FILTER (WHERE b.player1 = a.player2 AND b.player2 = a.player1) AS lead
  FROM dated a LEFT JOIN dated b ON b.target = 1 AND b.match_day < a.match_day
    AND least(a.player1, a.player2) = least(b.player1, b.player2)
    AND greatest(a.player1, a.player2) = greatest(b.player1, b.player2)
  GROUP BY a.match_id
)
SELECT m.match_id, d.match_day, m.player1_id, m.player2_id, m.target,
       CASE WHEN d.match_day IS NOT NULL THEN w1.n END AS wins_player1,
       CASE WHEN d.match_day IS NOT NULL THEN w2.n END AS wins_player2,
       CASE WHEN d.match_day IS NOT NULL THEN l.lead END AS head_to_head, m.surface_id
FROM model m JOIN dated d ON d.match_id = m.match_id JOIN leads l ON l.match_id = m.match_id
LEFT JOIN wins w1 ON w1.player = d.player1 AND w1.match_day = d.match_day
LEFT JOIN wins w2 ON w2.player = d.player2 AND w2.match_day = d.match_day"""


def _norm(name: str) -> str:
    """A name without surrounding white space, in lower case."""
    return f"lower(regexp_replace({name}, '^{_PY_WS}+|{_PY_WS}+$', '', 'g'))"


# Records of players over all spellings of their names.
UNIFY_PLAYER_RECORDS_SQL = f"""WITH {_MODEL}, spelled AS (
  SELECT *, {_norm('player')} AS norm FROM players
), united AS (
  SELECT norm, min(player_id) AS player_id, count(*) AS spellings FROM spelled GROUP BY norm
), games AS (
  SELECT {_norm('player1')} AS a, {_norm('player2')} AS b, {_norm('winner')} AS w FROM clean
), wins AS (
  SELECT w AS norm, count(*) AS wins FROM games GROUP BY w
), played AS (
  SELECT norm, count(*) AS matches
  FROM (SELECT a AS norm FROM games UNION ALL SELECT b FROM games WHERE a <> b) GROUP BY norm
)
SELECT n.player_id, p.player, n.spellings, g.matches, coalesce(w.wins, 0) AS wins, coalesce(w.wins, 0) - p.total_wins AS missed_wins
FROM united n JOIN players p ON p.player_id = n.player_id JOIN played g ON g.norm = n.norm LEFT JOIN wins w ON w.norm = n.norm"""
