"""Reference SQL (DuckDB dialect) for the final tables of the streaming jobs.

A streaming job's result over the whole stream is a plain query over all
its input, which these constants state; the tests run the jobs on the
feed split into many files and compare.
"""

from crease.functions.rounding import sql_ratio_round as rr
from crease.plans.reference_sql import INT_MATCH_CONTEXT_SQL, STG_MATCHES_SELECT

_FIRST = """
first_messages AS (
  SELECT * FROM delivery_feed
  QUALIFY ROW_NUMBER() OVER (PARTITION BY match_id, inning, "over", ball ORDER BY feed_id) = 1
)"""

FEED_DEDUPE_SQL = f"WITH {_FIRST} SELECT * FROM first_messages"

LIVE_SCOREBOARD_SQL = f"""
WITH {_FIRST},
s AS (
  SELECT match_id, inning, CAST(SUM(total_runs) AS BIGINT) AS runs, CAST(SUM(is_wicket) AS BIGINT) AS wickets,
         CAST(COUNT(*) FILTER (WHERE extras_type IS NULL OR extras_type NOT IN ('wides', 'noballs')) AS BIGINT) AS legal_balls,
         MAX(event_time) AS last_event_time
  FROM first_messages GROUP BY match_id, inning
)
SELECT match_id, inning, runs, wickets, legal_balls,
       CAST(legal_balls // 6 AS VARCHAR) || '.' || CAST(legal_balls % 6 AS VARCHAR) AS overs, last_event_time
FROM s
"""

_STATE = f"""
WITH {_FIRST},
state AS (
  SELECT match_id, inning, "over", ball,
         CAST(SUM(total_runs) OVER w AS BIGINT) AS runs_so_far,
         CAST(SUM(is_wicket) OVER w AS BIGINT) AS wickets_fallen,
         CAST(ROW_NUMBER() OVER w AS BIGINT) AS ball_number
  FROM first_messages
  WINDOW w AS (PARTITION BY match_id, inning ORDER BY "over", ball ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)"""

LIVE_INNINGS_STATE_SQL = f"""{_STATE}
SELECT *, {rr("runs_so_far * 6", "ball_number", 2)} AS current_run_rate FROM state
"""

LIVE_PRESSURE_ALERTS_SQL = f"""{_STATE},
stg_matches AS ({STG_MATCHES_SELECT}),
targets AS (
  SELECT match_id, MIN(target_runs) AS target_runs FROM stg_matches
  WHERE match_id IS NOT NULL AND target_runs IS NOT NULL
  GROUP BY match_id HAVING MIN(target_runs) = MAX(target_runs)
),
chase AS (
  SELECT s.*, t.target_runs - s.runs_so_far AS runs_required, 120 - s.ball_number AS balls_remaining
  FROM state s JOIN targets t ON s.match_id = t.match_id WHERE s.inning = 2
)
SELECT match_id, "over", ball, runs_required, balls_remaining,
       {rr("runs_required * 6", "balls_remaining", 2)} AS required_run_rate
FROM chase WHERE balls_remaining > 0 AND runs_required * 6 > balls_remaining * 10
"""

FEED_EVENT_WINDOWS_SQL = f"""
WITH {_FIRST},
b AS (SELECT *, to_timestamp((epoch(event_time)::BIGINT // 300) * 300) AS window_start FROM first_messages)
SELECT match_id, window_start, window_start + INTERVAL 5 MINUTE AS window_end,
       CAST(COUNT(*) AS BIGINT) AS balls, CAST(SUM(total_runs) AS BIGINT) AS runs,
       CAST(SUM(is_wicket) AS BIGINT) AS wickets
FROM b GROUP BY match_id, window_start
"""

STREAMING_CONTEXT_APPEND_SQL = INT_MATCH_CONTEXT_SQL
CONTEXT_INCREMENTAL_REFRESH_SQL = INT_MATCH_CONTEXT_SQL
