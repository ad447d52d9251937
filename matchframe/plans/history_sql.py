"""Plain SQL statements of what the match-history jobs compute, written for
DuckDB over the input tables registered as views under their own names.

They restate the rules row by row (windows over whole tables, correlated
lookups) without any concern for scale, so the tests can compare the
distributed jobs against an independent formulation.
"""

# Python's str.strip() white space, as an RE2 character class.
_PY_WS = r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

_SCORES = f"""
scored AS (
  SELECT *,
    CASE WHEN regexp_full_match(regexp_replace(sets1, '^{_PY_WS}+|{_PY_WS}+$', '', 'g'), '[+-]?[0-9]+')
         THEN TRY_CAST(regexp_replace(sets1, '^{_PY_WS}+|{_PY_WS}+$', '', 'g') AS INTEGER) END AS sets1_value,
    CASE WHEN regexp_full_match(regexp_replace(sets2, '^{_PY_WS}+|{_PY_WS}+$', '', 'g'), '[+-]?[0-9]+')
         THEN TRY_CAST(regexp_replace(sets2, '^{_PY_WS}+|{_PY_WS}+$', '', 'g') AS INTEGER) END AS sets2_value
  FROM raw_matches
), judged AS (
  SELECT *,
    CASE WHEN source_match_id IS NULL OR match_date IS NULL OR player1 IS NULL OR player2 IS NULL
         THEN 'missing_field'
         WHEN sets1_value IS NULL OR sets2_value IS NULL THEN 'bad_score' END AS reason
  FROM scored
)"""

# One row per raw row: integer scores and the rejection reason.
DROP_MALFORMED_MATCHES_SQL = f"""
WITH {_SCORES}
SELECT seq, sets1_value, sets2_value, reason FROM judged
"""

_HISTORY = _SCORES + """,
match_rows AS (
  SELECT sha256(event_id || source_match_id || match_date) AS match_id, seq, event_id, match_date,
         player1, CASE WHEN player1_country = 'World' THEN 'Russia' ELSE player1_country END AS player1_country,
         player2, CASE WHEN player2_country = 'World' THEN 'Russia' ELSE player2_country END AS player2_country,
         CASE WHEN sets1_value > sets2_value THEN player1 ELSE player2 END AS winner,
         CASE WHEN sets1_value > sets2_value THEN player2 ELSE player1 END AS loser
  FROM judged WHERE reason IS NULL
), history AS (
  SELECT match_id, seq, event_id, match_date, player1, player1_country, player2, player2_country,
         winner, loser
  FROM (SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY seq) AS rn FROM match_rows)
  WHERE rn = 1
)"""

# The deduplicated match table.
MATCH_HISTORY_SQL = f"WITH {_HISTORY}\nSELECT * FROM history"

_CLEAN = _HISTORY + r""",
completed AS (
  SELECT * REPLACE (
    CASE WHEN regexp_matches(match_date, '^[0-9]{4}-[0-9]{2}.[0-9]{2}') THEN match_date
         WHEN regexp_matches(event_id, '[0-9]{4}')
         THEN regexp_extract(event_id, '[0-9]{4}') || '-' || match_date
         ELSE match_date END AS match_date)
  FROM history
), bad_titles AS (
  SELECT DISTINCT event_id FROM completed
  WHERE NOT regexp_matches(event_id, '[0-9]{4}')
    AND NOT regexp_matches(match_date, '^[0-9]{4}-[0-9]{2}.[0-9]{2}')
), seasons AS (
  SELECT *, CASE WHEN regexp_full_match(substr(match_date, 1, 4), '[0-9]{4}')
                 THEN CAST(substr(match_date, 1, 4) AS INTEGER) END AS match_year
  FROM completed WHERE event_id NOT IN (SELECT event_id FROM bad_titles)
), recent AS (
  SELECT * FROM seasons WHERE match_year >= 2010
), event_names AS (
  SELECT DISTINCT regexp_extract(event_id, 'ATP\s(.+?)\s\d{4}', 1) AS event_name FROM recent
  WHERE regexp_extract(event_id, 'ATP\s(.+?)\s\d{4}', 1) <> ''
), named AS (
  SELECT r.*, (
    SELECT n.event_name FROM event_names n
    WHERE contains(translate(r.event_id, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                   'atp ' || translate(n.event_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'))
    ORDER BY length(n.event_name) DESC, n.event_name DESC LIMIT 1) AS event_name
  FROM recent r
), surface_dim AS (
  SELECT event_name, max(CASE WHEN court_surface <> '' THEN court_surface END) AS court_surface
  FROM surface_lookup WHERE event_name IS NOT NULL GROUP BY event_name
), clean AS (
  SELECT n.match_id, n.seq, n.event_id, n.match_date, n.player1, n.player1_country, n.player2,
         n.player2_country, n.winner, n.loser, n.match_year, n.event_name, d.court_surface
  FROM named n LEFT JOIN surface_dim d ON d.event_name = n.event_name
)"""

# The cleaned match history.
CLEAN_MATCHES_SQL = f"WITH {_CLEAN}\nSELECT * FROM clean"

_MODEL = _CLEAN + """,
targeted AS (
  SELECT *, CASE WHEN winner = player1 THEN 1 ELSE 0 END AS target FROM clean
), seats AS (
  SELECT player1 AS player, 1 AS side, seq, target AS won FROM targeted
  UNION ALL
  SELECT player2, 2, seq, 1 - target FROM targeted
), first_seats AS (
  SELECT player, side, seq FROM (
    SELECT *, row_number() OVER (PARTITION BY player ORDER BY side, seq) AS rn FROM seats) WHERE rn = 1
), players AS (
  SELECT f.player, row_number() OVER (ORDER BY f.side, f.seq) AS player_id, w.total_wins
  FROM first_seats f JOIN (SELECT player, sum(won)::BIGINT AS total_wins FROM seats GROUP BY player) w
    ON w.player = f.player
), pair_wins AS (
  SELECT player1, player2, sum(target) AS w FROM targeted GROUP BY player1, player2
), with_h2h AS (
  SELECT t.*, (coalesce(a.w, 0) - coalesce(b.w, 0))::BIGINT AS head_to_head
  FROM targeted t
  LEFT JOIN pair_wins a ON a.player1 = t.player1 AND a.player2 = t.player2
  LEFT JOIN pair_wins b ON b.player1 = t.player2 AND b.player2 = t.player1
), encoded AS (
  SELECT h.seq, h.match_id, p1.player_id AS player1_id, p2.player_id AS player2_id, h.target,
         p1.total_wins AS total_wins_player1, p2.total_wins AS total_wins_player2, h.head_to_head,
         CASE h.court_surface WHEN 'Hard Court' THEN 1 WHEN 'Clay' THEN 2 WHEN 'Grass' THEN 3 END AS surface_id,
         CASE WHEN h.target = 1 THEN p1.player_id ELSE p2.player_id END AS winner_id,
         CASE WHEN h.target = 1 THEN p2.player_id ELSE p1.player_id END AS loser_id
  FROM with_h2h h JOIN players p1 ON p1.player = h.player1 JOIN players p2 ON p2.player = h.player2
), model AS (
  SELECT seq, match_id, player1_id, player2_id, target, total_wins_player1, total_wins_player2,
         head_to_head, surface_id,
         ('0x' || substr(sha256(CAST(winner_id AS VARCHAR) || '#' || CAST(loser_id AS VARCHAR)), 1, 12))::BIGINT
           AS winner_loser_hash
  FROM encoded WHERE surface_id IS NOT NULL
)"""

# The players table: dense ids by first appearance and win totals.
PLAYER_INDEX_SQL = f"WITH {_MODEL}\nSELECT player, player_id, total_wins FROM players"

# The model table.
MODEL_TABLE_SQL = f"WITH {_MODEL}\nSELECT * FROM model"

_STATS = _MODEL + """,
seat AS (
  SELECT player1_id AS player_id, player2_id AS opponent_id, 1 AS side, seq, surface_id,
         target AS won, head_to_head, total_wins_player1 AS own_total FROM model
  UNION ALL
  SELECT player2_id, player1_id, 2, seq, surface_id, 1 - target, head_to_head, total_wins_player2
  FROM model
), first_total AS (
  SELECT player_id, own_total FROM (
    SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY side, seq) AS rn FROM seat) WHERE rn = 1
), rival AS (
  SELECT player_id, opponent_id,
         CASE WHEN side = 1 THEN head_to_head ELSE abs(head_to_head) END AS score, side FROM (
    SELECT *, row_number() OVER (PARTITION BY player_id
             ORDER BY CASE WHEN side = 1 THEN head_to_head ELSE abs(head_to_head) END DESC, side, seq) AS rn
    FROM seat) WHERE rn = 1
), fav AS (
  SELECT player_id, surface_id, wins FROM (
    SELECT player_id, surface_id, count(*) AS wins,
           row_number() OVER (PARTITION BY player_id ORDER BY count(*) DESC, surface_id) AS rn
    FROM seat WHERE won = 1 GROUP BY player_id, surface_id) WHERE rn = 1
)"""

# Every player's total wins, nemesis and favourite surface.
PLAYER_STATS_SQL = f"""WITH {_STATS}
SELECT p.player, t.own_total AS total_wins, o.player AS nemesis,
       CASE f.surface_id WHEN 1 THEN 'Hard Court' WHEN 2 THEN 'Clay' WHEN 3 THEN 'Grass' END
         AS favorite_surface
FROM players p
LEFT JOIN first_total t ON t.player_id = p.player_id
LEFT JOIN rival r ON r.player_id = p.player_id
LEFT JOIN players o ON o.player_id = r.opponent_id
LEFT JOIN fav f ON f.player_id = p.player_id
"""

# The stable key of every raw row with all three key parts.
MATCH_KEY_SQL = """SELECT seq, sha256(event_id || source_match_id || match_date) AS match_id
FROM raw_matches WHERE event_id IS NOT NULL AND source_match_id IS NOT NULL AND match_date IS NOT NULL"""

# Winner, loser and recoded countries of every valid raw row.
DERIVE_WINNER_LOSER_SQL = f"""WITH {_HISTORY}
SELECT seq, winner, loser, player1_country, player2_country FROM match_rows"""

# Kept flag and kept seq of every valid raw row.
DEDUPE_MATCHES_SQL = f"""WITH {_HISTORY}
SELECT seq, match_id, seq = min(seq) OVER (PARTITION BY match_id) AS kept,
       min(seq) OVER (PARTITION BY match_id) AS first_seq
FROM match_rows"""

# Matches held by several valid rows and the copies disagreeing with the kept one.
CONFLICTING_DUPLICATES_SQL = f"""WITH {_HISTORY}, keyed AS (
  SELECT j.*, sha256(event_id || source_match_id || match_date) AS match_id FROM judged j WHERE reason IS NULL
), kept AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY seq) AS rn FROM keyed) WHERE rn = 1
)
SELECT k.match_id, count(*) AS copies, min(p.seq) AS kept_seq,
       count(*) FILTER (WHERE k.seq <> p.seq AND (
         k.player1 IS DISTINCT FROM p.player1 OR k.player2 IS DISTINCT FROM p.player2
         OR k.player1_country IS DISTINCT FROM p.player1_country
         OR k.player2_country IS DISTINCT FROM p.player2_country
         OR k.sets1_value IS DISTINCT FROM p.sets1_value OR k.sets2_value IS DISTINCT FROM p.sets2_value))
         AS differing_copies
FROM keyed k JOIN kept p ON p.match_id = k.match_id
GROUP BY k.match_id HAVING count(*) >= 2"""

# Completed date of every match.
COMPLETE_MATCH_DATE_SQL = f"WITH {_CLEAN}\nSELECT match_id, match_date FROM completed"

# Matches left after dropping events without a year.
DROP_YEARLESS_EVENTS_SQL = f"""WITH {_CLEAN}
SELECT match_id, event_id, match_date FROM completed WHERE event_id NOT IN (SELECT event_id FROM bad_titles)"""

# Matches from the cutoff season on.
FILTER_MIN_YEAR_SQL = f"WITH {_CLEAN}\nSELECT match_id, match_year FROM recent"

# Distinct event names of the recent titles.
DISTINCT_EVENT_NAMES_SQL = f"WITH {_CLEAN}\nSELECT event_name FROM event_names"

# Event name of every recent match.
ASSIGN_EVENT_NAME_SQL = f"WITH {_CLEAN}\nSELECT match_id, event_name FROM named"

# Court surface of every recent match.
ENRICH_SURFACE_SQL = f"WITH {_CLEAN}\nSELECT match_id, court_surface FROM clean"

# Events without a surface after cleaning.
EVENTS_WITHOUT_SURFACE_SQL = f"""WITH {_CLEAN}
SELECT event_name, count(*) AS match_count, count(DISTINCT event_id) AS title_count
FROM clean WHERE court_surface IS NULL GROUP BY event_name"""

# Matches and distinct players per season and surface.
SEASON_SURFACE_COUNTS_SQL = f"""WITH {_CLEAN}
SELECT match_year, court_surface, count(*) AS matches,
       (SELECT count(DISTINCT p) FROM (
          SELECT player1 AS p FROM clean c2 WHERE c2.match_year = c.match_year
            AND c2.court_surface IS NOT DISTINCT FROM c.court_surface
          UNION ALL SELECT player2 FROM clean c2 WHERE c2.match_year = c.match_year
            AND c2.court_surface IS NOT DISTINCT FROM c.court_surface)) AS players
FROM clean c GROUP BY match_year, court_surface"""

# Distinct player names of the cleaned history.
DISTINCT_PLAYERS_SQL = f"""WITH {_CLEAN}
SELECT player1 AS player FROM clean UNION SELECT player2 FROM clean"""

# Stored head-to-head of every cleaned match.
HEAD_TO_HEAD_FEATURE_SQL = f"WITH {_MODEL}\nSELECT match_id, head_to_head FROM with_h2h"

# Winner-loser hash of every cleaned match.
MATCHUP_HASH_SQL = f"""WITH {_MODEL}
SELECT match_id, winner_id, loser_id,
       ('0x' || substr(sha256(CAST(winner_id AS VARCHAR) || '#' || CAST(loser_id AS VARCHAR)), 1, 12))::BIGINT
         AS winner_loser_hash
FROM encoded"""

# Every model row from both sides.
PLAYER_PERSPECTIVE_SQL = f"""WITH {_MODEL}
SELECT seq, 1 AS side, player1_id AS player_id, player2_id AS opponent_id, target AS won, surface_id, head_to_head
FROM model
UNION ALL
SELECT seq, 2, player2_id, player1_id, 1 - target, surface_id, head_to_head FROM model"""

# The stats lookup's win total for every player with model rows.
LOOKUP_TOTAL_WINS_SQL = f"WITH {_STATS}\nSELECT player_id, own_total AS total_wins FROM first_total"

# Every player's nemesis, score and side.
NEMESIS_SQL = f"""WITH {_STATS}
SELECT p.player, o.player AS nemesis, r.score, r.side
FROM rival r JOIN players p ON p.player_id = r.player_id JOIN players o ON o.player_id = r.opponent_id"""

# Every winning player's favourite surface.
FAVORITE_SURFACE_SQL = f"""WITH {_STATS}
SELECT p.player, f.surface_id,
       CASE f.surface_id WHEN 1 THEN 'Hard Court' WHEN 2 THEN 'Clay' WHEN 3 THEN 'Grass' END AS favorite_surface,
       f.wins AS wins_on_surface
FROM fav f JOIN players p ON p.player_id = f.player_id"""

# Matches, wins, losses and win rate per player and surface over the model table.
PLAYER_SURFACE_RECORDS_SQL = f"""WITH {_STATS}
SELECT p.player, s.surface_id,
       CASE s.surface_id WHEN 1 THEN 'Hard Court' WHEN 2 THEN 'Clay' WHEN 3 THEN 'Grass' END AS court_surface,
       count(*) AS matches, sum(s.won)::BIGINT AS wins, count(*) - sum(s.won)::BIGINT AS losses,
       sum(s.won) / count(*) AS win_rate
FROM seat s JOIN players p ON p.player_id = s.player_id
GROUP BY p.player, s.player_id, s.surface_id"""
