"""Reference SQL (DuckDB dialect) for the cards, season tables, readouts and checks.

Each constant states what one query returns over the raw tables registered
as views; the tests compare the DataFrame code against it.
"""

from crease.functions.rounding import sql_ratio_round as rr
from crease.plans.reference_sql import (
    FIRST_INNINGS_SCORES_CTE,
    MART_DEATH_BOWLING_SQL,
    MART_PARTNERSHIPS_SQL,
    MART_PRESSURE_BATTING_SQL,
    MART_VENUE_BIAS_SQL,
    with_models,
)

_LEGAL = "(extras_type IS NULL OR extras_type NOT IN ('wides', 'noballs'))"
_FACED = "(extras_type IS NULL OR extras_type <> 'wides')"

INNINGS_SUMMARY_SQL = f"""
SELECT match_id, inning, CAST(SUM(total_runs) AS BIGINT) AS runs, CAST(SUM(is_wicket) AS BIGINT) AS wickets,
       CAST(COUNT(*) AS BIGINT) AS deliveries,
       CAST(COUNT(*) FILTER (WHERE {_LEGAL}) AS BIGINT) AS legal_balls,
       CAST(SUM(extra_runs) AS BIGINT) AS extras,
       CAST(COUNT(*) FILTER (WHERE batsman_runs = 4) AS BIGINT) AS fours,
       CAST(COUNT(*) FILTER (WHERE batsman_runs = 6) AS BIGINT) AS sixes
FROM deliveries_raw GROUP BY match_id, inning
"""

BATTING_SCORECARD_SQL = with_models(f""",
players AS (
  SELECT match_id, inning, batter AS player FROM stg_deliveries WHERE batter IS NOT NULL
  UNION
  SELECT match_id, inning, player_dismissed FROM stg_deliveries WHERE player_dismissed IS NOT NULL
),
bat AS (
  SELECT match_id, inning, batter AS player, SUM(batsman_runs) AS runs,
         COUNT(*) FILTER (WHERE {_FACED}) AS balls,
         COUNT(*) FILTER (WHERE batsman_runs = 4) AS fours,
         COUNT(*) FILTER (WHERE batsman_runs = 6) AS sixes
  FROM stg_deliveries GROUP BY ALL
),
firsts AS (
  SELECT match_id, inning, player_dismissed AS player, dismissal_kind AS kind,
         ROW_NUMBER() OVER (PARTITION BY match_id, inning, player_dismissed
                            ORDER BY over_num NULLS FIRST, ball NULLS FIRST, dismissal_kind NULLS FIRST) AS rn
  FROM stg_deliveries WHERE player_dismissed IS NOT NULL
)
SELECT p.match_id, p.inning, p.player, CAST(COALESCE(b.runs, 0) AS BIGINT) AS runs,
       CAST(COALESCE(b.balls, 0) AS BIGINT) AS balls,
       CAST(COALESCE(b.fours, 0) AS BIGINT) AS fours, CAST(COALESCE(b.sixes, 0) AS BIGINT) AS sixes,
       f.player IS NOT NULL AS out, f.kind AS dismissal_kind,
       {rr("COALESCE(b.runs, 0) * 100", "COALESCE(b.balls, 0)", 2)} AS strike_rate
FROM players p
LEFT JOIN bat b ON p.match_id IS NOT DISTINCT FROM b.match_id AND p.inning IS NOT DISTINCT FROM b.inning AND p.player = b.player
LEFT JOIN (SELECT * FROM firsts WHERE rn = 1) f
  ON p.match_id IS NOT DISTINCT FROM f.match_id AND p.inning IS NOT DISTINCT FROM f.inning AND p.player = f.player
""")

BOWLING_SCORECARD_SQL = with_models(f"""
SELECT match_id, inning, bowler,
       CAST(COUNT(*) FILTER (WHERE {_LEGAL}) AS BIGINT) AS legal_balls,
       CAST(SUM(total_runs) AS BIGINT) AS runs_conceded, CAST(SUM(is_wicket) AS BIGINT) AS wickets,
       CAST(COUNT(*) FILTER (WHERE is_dot_ball) AS BIGINT) AS dots,
       {rr("SUM(total_runs) * 6", f"COUNT(*) FILTER (WHERE {_LEGAL})", 2)} AS economy
FROM stg_deliveries GROUP BY match_id, inning, bowler
""")

BATTER_VS_BOWLER_SQL = with_models(f"""
SELECT batter, bowler, CAST(COUNT(*) AS BIGINT) AS balls, CAST(SUM(batsman_runs) AS BIGINT) AS runs,
       CAST(COUNT(*) FILTER (WHERE is_dot_ball) AS BIGINT) AS dots,
       CAST(COUNT(*) FILTER (WHERE is_boundary) AS BIGINT) AS boundaries,
       CAST(COUNT(*) FILTER (WHERE player_dismissed = batter
                             AND (dismissal_kind IS NULL OR dismissal_kind <> 'run out')) AS BIGINT) AS dismissals,
       {rr("SUM(batsman_runs) * 100", "COUNT(*)", 2)} AS strike_rate
FROM stg_deliveries GROUP BY batter, bowler
""")

PHASE_RUN_RATES_BY_SEASON_SQL = with_models(f"""
SELECT season, match_phase, CAST(COUNT(*) AS BIGINT) AS balls, CAST(SUM(total_runs) AS BIGINT) AS runs,
       CAST(SUM(is_wicket) AS BIGINT) AS wickets,
       {rr("SUM(total_runs) * 6", "COUNT(*)", 2)} AS run_rate,
       {rr("COUNT(*) FILTER (WHERE is_boundary) * 100", "COUNT(*)", 1)} AS boundary_pct
FROM int_match_context WHERE match_phase IS NOT NULL GROUP BY season, match_phase
""")

TOSS_TREND_BY_SEASON_SQL = with_models(f"""
SELECT season, CAST(COUNT(*) AS BIGINT) AS matches,
       {rr("COUNT(*) FILTER (WHERE toss_decision = 'field') * 100", "COUNT(*)", 1)} AS field_first_pct,
       CAST(COUNT(*) FILTER (WHERE winner IS NOT NULL) AS BIGINT) AS decided,
       {rr("COUNT(*) FILTER (WHERE winner IS NOT NULL AND toss_winner_won) * 100",
           "COUNT(*) FILTER (WHERE winner IS NOT NULL)", 1)} AS toss_win_pct
FROM stg_matches GROUP BY season
""")

TEAM_SEASON_TABLE_SQL = with_models(""",
dm AS (SELECT DISTINCT * FROM stg_matches),
sides AS (
  SELECT season, team1 AS team, winner, result FROM dm
  UNION ALL
  SELECT season, team2 AS team, winner, result FROM dm
)
SELECT season, team, CAST(COUNT(*) AS BIGINT) AS played,
       CAST(COUNT(*) FILTER (WHERE winner = team) AS BIGINT) AS won,
       CAST(COUNT(*) - COUNT(*) FILTER (WHERE winner = team) - COUNT(*) FILTER (WHERE winner IS NULL) AS BIGINT) AS lost,
       CAST(COUNT(*) FILTER (WHERE result = 'tie') AS BIGINT) AS tied,
       CAST(COUNT(*) FILTER (WHERE winner IS NULL) AS BIGINT) AS no_result
FROM sides GROUP BY season, team
""")

HEAD_TO_HEAD_RESULTS_SQL = with_models(""",
dm AS (SELECT DISTINCT * FROM stg_matches WHERE team1 IS NOT NULL AND team2 IS NOT NULL),
p AS (SELECT least(team1, team2) AS team_a, greatest(team1, team2) AS team_b, winner FROM dm)
SELECT team_a, team_b, CAST(COUNT(*) AS BIGINT) AS matches,
       CAST(COUNT(*) FILTER (WHERE winner = team_a) AS BIGINT) AS wins_a,
       CAST(COUNT(*) FILTER (WHERE winner = team_b) AS BIGINT) AS wins_b,
       CAST(COUNT(*) FILTER (WHERE winner IS NULL) AS BIGINT) AS no_result
FROM p GROUP BY team_a, team_b
""")

PLAYER_SEASON_BATTING_SQL = with_models(f""",
inn AS (
  SELECT batter, season, match_id, inning, SUM(batsman_runs) AS score,
         COUNT(*) FILTER (WHERE {_FACED}) AS balls
  FROM int_match_context GROUP BY ALL
)
SELECT batter, season, CAST(COUNT(*) AS BIGINT) AS innings, CAST(SUM(score) AS BIGINT) AS runs,
       CAST(SUM(balls) AS BIGINT) AS balls,
       CAST(COUNT(*) FILTER (WHERE score BETWEEN 50 AND 99) AS BIGINT) AS fifties,
       CAST(COUNT(*) FILTER (WHERE score >= 100) AS BIGINT) AS hundreds,
       CAST(MAX(score) AS BIGINT) AS highest,
       {rr("SUM(score) * 100", "SUM(balls)", 2)} AS strike_rate
FROM inn GROUP BY batter, season
""")

VENUE_SEASON_SCORING_SQL = with_models(f""",
{FIRST_INNINGS_SCORES_CTE},
attrs AS (SELECT DISTINCT match_id, venue, season FROM int_match_context),
j AS (SELECT a.venue, a.season, f.match_id, f.first_innings_score AS score
      FROM first_innings f JOIN attrs a ON f.match_id IS NOT DISTINCT FROM a.match_id)
SELECT venue, season, CAST(COUNT(DISTINCT match_id) AS BIGINT) AS matches,
       {rr("SUM(score)", "COUNT(score)", 1)} AS avg_score,
       CAST(MIN(score) AS BIGINT) AS min_score, CAST(MAX(score) AS BIGINT) AS max_score
FROM j GROUP BY venue, season
""")

DISMISSAL_KIND_SHARES_SQL = with_models(f""",
k AS (SELECT season, dismissal_kind, COUNT(*) AS wickets FROM int_match_context WHERE is_wicket = 1 GROUP BY ALL)
SELECT season, dismissal_kind, CAST(wickets AS BIGINT) AS wickets,
       {rr("wickets * 100", "SUM(wickets) OVER (PARTITION BY season)", 1)} AS pct
FROM k
""")

BOWLER_SEASON_STATS_SQL = with_models(f"""
SELECT bowler, season, CAST(COUNT(*) AS BIGINT) AS balls,
       CAST(COUNT(*) FILTER (WHERE {_LEGAL}) AS BIGINT) AS legal_balls,
       CAST(SUM(total_runs) AS BIGINT) AS runs_conceded, CAST(SUM(is_wicket) AS BIGINT) AS wickets,
       {rr("SUM(total_runs) * 6", "COUNT(*)", 2)} AS economy,
       {rr("COUNT(*) FILTER (WHERE match_phase = 'death') * 100", "COUNT(*)", 1)} AS death_pct
FROM int_match_context GROUP BY bowler, season
""")

PARTNERSHIP_STANDS_SQL = with_models(""",
s AS (SELECT *, wickets_fallen - is_wicket + 1 AS stand FROM int_match_context),
g AS (
  SELECT match_id, inning, stand,
         arg_min({'b': batter, 'n': non_striker}, ball_number) AS first_row,
         arg_max({'w': is_wicket}, ball_number).w AS last_w,
         SUM(total_runs) AS runs, COUNT(*) AS balls
  FROM s GROUP BY ALL
)
SELECT match_id, inning, stand,
       CASE WHEN first_row.b IS NOT NULL AND first_row.n IS NOT NULL THEN least(first_row.b, first_row.n) END AS player_a,
       CASE WHEN first_row.b IS NOT NULL AND first_row.n IS NOT NULL THEN greatest(first_row.b, first_row.n) END AS player_b,
       CAST(runs AS BIGINT) AS runs, CAST(balls AS BIGINT) AS balls,
       COALESCE(last_w = 1, FALSE) AS ended_by_wicket
FROM g
""")
TOP_PARTNERSHIP_PLAYERS_SQL = f"""
WITH p AS ({MART_PARTNERSHIPS_SQL}),
t AS (SELECT * FROM p WHERE runs_rank <= 4),
n AS (SELECT player_a AS player FROM t UNION ALL SELECT player_b FROM t WHERE player_b IS DISTINCT FROM player_a)
SELECT player, CAST(COUNT(*) AS BIGINT) AS appearances FROM n WHERE player IS NOT NULL GROUP BY player
"""

TOSS_DECISION_SHARE_SQL = with_models(f"""
SELECT toss_decision, CAST(COUNT(*) AS BIGINT) AS matches,
       {rr("COUNT(*) * 100", "SUM(COUNT(*)) OVER ()", 1)} AS pct
FROM stg_matches GROUP BY toss_decision
""")

TOP_DEATH_ECONOMY_SQL = f"""
SELECT * FROM ({MART_DEATH_BOWLING_SQL}) ORDER BY economy_rank, bowler LIMIT 10
"""

TOP_PRESSURE_INDEX_SQL = f"""
SELECT * FROM ({MART_PRESSURE_BATTING_SQL}) ORDER BY pressure_index DESC NULLS LAST, batter LIMIT 10
"""

TOP_TOSS_DEPENDENCY_SQL = f"""
SELECT * FROM ({MART_VENUE_BIAS_SQL}) ORDER BY toss_win_pct DESC, venue ASC NULLS FIRST LIMIT 10
"""

TOP_PARTNERSHIPS_SQL = f"""
SELECT * FROM ({MART_PARTNERSHIPS_SQL})
ORDER BY runs_together DESC, player_a ASC NULLS FIRST, player_b ASC NULLS FIRST LIMIT 10
"""

CHECK_UNIQUE_MATCH_ID_SQL = with_models("""
SELECT match_id, CAST(COUNT(*) AS BIGINT) AS copies FROM stg_matches
WHERE match_id IS NOT NULL GROUP BY match_id HAVING COUNT(*) > 1
""")

CHECK_UNIQUE_DELIVERY_ID_SQL = with_models("""
SELECT delivery_id, CAST(COUNT(*) AS BIGINT) AS copies FROM stg_deliveries
WHERE delivery_id IS NOT NULL GROUP BY delivery_id HAVING COUNT(*) > 1
""")

CHECK_NOT_NULL_SQL = with_models("""
SELECT 'stg_matches' AS table_name, 'match_id' AS column_name,
       CAST(COUNT(*) FILTER (WHERE match_id IS NULL) AS BIGINT) AS null_rows FROM stg_matches
UNION ALL
SELECT 'stg_matches', 'season', CAST(COUNT(*) FILTER (WHERE season IS NULL) AS BIGINT) FROM stg_matches
UNION ALL
SELECT 'stg_deliveries', 'delivery_id', CAST(COUNT(*) FILTER (WHERE delivery_id IS NULL) AS BIGINT) FROM stg_deliveries
UNION ALL
SELECT 'stg_deliveries', 'match_id', CAST(COUNT(*) FILTER (WHERE match_id IS NULL) AS BIGINT) FROM stg_deliveries
""")

CHECK_ACCEPTED_PHASE_SQL = with_models("""
SELECT match_phase, CAST(COUNT(*) AS BIGINT) AS rows FROM stg_deliveries
WHERE match_phase IS NOT NULL AND match_phase NOT IN ('powerplay', 'middle', 'death')
GROUP BY match_phase
""")

CHECK_ORPHAN_DELIVERIES_SQL = """
SELECT match_id, CAST(COUNT(*) AS BIGINT) AS deliveries, CAST(COUNT(DISTINCT inning) AS BIGINT) AS innings
FROM deliveries_raw d
WHERE NOT EXISTS (SELECT 1 FROM matches_raw m WHERE m.id = d.match_id)
GROUP BY match_id
"""

CHECK_TARGET_CONSISTENCY_SQL = with_models(""",
t AS (SELECT DISTINCT match_id, target_runs FROM stg_matches
      WHERE match_id IS NOT NULL AND target_runs IS NOT NULL AND method IS NULL),
f AS (SELECT match_id, CAST(SUM(total_runs) AS BIGINT) AS first_innings_runs
      FROM deliveries_raw WHERE inning = 1 GROUP BY match_id)
SELECT t.match_id, t.target_runs, f.first_innings_runs
FROM t JOIN f ON t.match_id = f.match_id
WHERE NOT COALESCE(t.target_runs = f.first_innings_runs + 1, FALSE)
""")

RUN_DATA_TESTS_SQL = with_models(""",
r AS (
  SELECT 'unique_stg_matches_match_id' AS test,
         (SELECT COUNT(*) FROM (SELECT match_id FROM stg_matches WHERE match_id IS NOT NULL
                                GROUP BY match_id HAVING COUNT(*) > 1)) AS failures
  UNION ALL SELECT 'not_null_stg_matches_match_id', (SELECT COUNT(*) FROM stg_matches WHERE match_id IS NULL)
  UNION ALL SELECT 'not_null_stg_matches_season', (SELECT COUNT(*) FROM stg_matches WHERE season IS NULL)
  UNION ALL SELECT 'not_null_stg_deliveries_delivery_id', (SELECT COUNT(*) FROM stg_deliveries WHERE delivery_id IS NULL)
  UNION ALL SELECT 'not_null_stg_deliveries_match_id', (SELECT COUNT(*) FROM stg_deliveries WHERE match_id IS NULL)
  UNION ALL SELECT 'accepted_values_stg_deliveries_match_phase',
         (SELECT COUNT(DISTINCT match_phase) FROM stg_deliveries
          WHERE match_phase IS NOT NULL AND match_phase NOT IN ('powerplay', 'middle', 'death'))
)
SELECT test, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM r
""")

DELIVERIES_RULE_VIOLATIONS_SQL = """
WITH r AS (
  SELECT *, [
    CASE WHEN match_id IS NULL OR inning IS NULL OR "over" IS NULL OR ball IS NULL THEN 'null_key' END,
    CASE WHEN "over" IS NOT NULL AND "over" NOT BETWEEN 0 AND 19 THEN 'over_range' END,
    CASE WHEN inning IS NOT NULL AND inning NOT BETWEEN 1 AND 4 THEN 'inning_range' END,
    CASE WHEN COALESCE(total_runs <> batsman_runs + extra_runs, TRUE) THEN 'runs_sum' END,
    CASE WHEN is_wicket IS NULL OR is_wicket NOT IN (0, 1) THEN 'wicket_flag' END,
    CASE WHEN extras_type IS NULL OR extras_type NOT IN ('', 'wides', 'noballs', 'legbyes', 'byes', 'penalty')
         THEN 'extras_type' END
  ] AS rules FROM deliveries_raw
)
SELECT * EXCLUDE (rules, rule), rule FROM (SELECT *, unnest(rules) AS rule FROM r) WHERE rule IS NOT NULL
"""

FEED_LATENESS_REPORT_SQL = """
SELECT match_id, CAST(COUNT(*) AS BIGINT) AS messages,
       CAST(COUNT(DISTINCT (inning, "over", ball)) AS BIGINT) AS balls,
       CAST(COUNT(*) - COUNT(DISTINCT (inning, "over", ball)) AS BIGINT) AS resent,
       CAST(COUNT(*) FILTER (WHERE epoch_us(received_at) - epoch_us(event_time) > 600000000) AS BIGINT) AS late,
       MAX(epoch_us(received_at) - epoch_us(event_time)) / 1e6 AS max_delay_seconds
FROM delivery_feed GROUP BY match_id
"""

FEED_ARCHIVE_RECONCILE_SQL = """
WITH f AS (
  SELECT * FROM delivery_feed
  QUALIFY ROW_NUMBER() OVER (PARTITION BY match_id, inning, "over", ball ORDER BY feed_id) = 1
),
a AS (
  SELECT DISTINCT match_id, inning, "over", ball, batting_team, bowling_team, batter, bowler, non_striker,
         batsman_runs, extra_runs, total_runs, extras_type, is_wicket, player_dismissed, dismissal_kind, fielder
  FROM deliveries_raw
  WHERE match_id IS NOT NULL AND inning IS NOT NULL AND "over" IS NOT NULL AND ball IS NOT NULL
    AND match_id IN (SELECT match_id FROM delivery_feed)
),
j AS (
  SELECT COALESCE(f.match_id, a.match_id) AS match_id, COALESCE(f.inning, a.inning) AS inning,
         COALESCE(f."over", a."over") AS "over", COALESCE(f.ball, a.ball) AS ball,
         f.match_id IS NOT NULL AS in_feed, a.match_id IS NOT NULL AS in_archive,
         NOT (f.batting_team IS NOT DISTINCT FROM a.batting_team AND f.bowling_team IS NOT DISTINCT FROM a.bowling_team
          AND f.batter IS NOT DISTINCT FROM a.batter AND f.bowler IS NOT DISTINCT FROM a.bowler
          AND f.non_striker IS NOT DISTINCT FROM a.non_striker AND f.batsman_runs IS NOT DISTINCT FROM a.batsman_runs
          AND f.extra_runs IS NOT DISTINCT FROM a.extra_runs AND f.total_runs IS NOT DISTINCT FROM a.total_runs
          AND f.extras_type IS NOT DISTINCT FROM a.extras_type AND f.is_wicket IS NOT DISTINCT FROM a.is_wicket
          AND f.player_dismissed IS NOT DISTINCT FROM a.player_dismissed
          AND f.dismissal_kind IS NOT DISTINCT FROM a.dismissal_kind AND f.fielder IS NOT DISTINCT FROM a.fielder) AS differs
  FROM f FULL OUTER JOIN a
    ON f.match_id = a.match_id AND f.inning = a.inning AND f."over" = a."over" AND f.ball = a.ball
),
k AS (
  SELECT match_id, inning, "over", ball, bool_or(in_feed) AS in_feed,
         COUNT(*) FILTER (WHERE in_archive) AS archive_rows,
         bool_or(in_feed AND in_archive AND differs) AS differs
  FROM j GROUP BY ALL
)
SELECT match_id, inning, "over", ball,
       CASE WHEN archive_rows = 0 THEN 'feed_only' WHEN NOT in_feed THEN 'archive_only' ELSE 'different' END AS status,
       CAST(archive_rows AS BIGINT) AS archive_rows
FROM k WHERE archive_rows = 0 OR NOT in_feed OR differs
"""

BOWLER_VS_TEAM_SQL = with_models(f"""
SELECT bowler, batting_team, season, CAST(COUNT(*) AS BIGINT) AS balls,
       CAST(COUNT(*) FILTER (WHERE {_LEGAL}) AS BIGINT) AS legal_balls,
       CAST(SUM(total_runs) AS BIGINT) AS runs_conceded, CAST(SUM(is_wicket) AS BIGINT) AS wickets,
       {rr("SUM(total_runs) * 6", f"COUNT(*) FILTER (WHERE {_LEGAL})", 2)} AS economy,
       {rr(f"COUNT(*) FILTER (WHERE {_LEGAL})", "SUM(is_wicket)", 1)} AS balls_per_wicket
FROM int_match_context GROUP BY bowler, batting_team, season
""")

CHASE_OUTCOME_BY_TARGET_BAND_SQL = with_models(f""",
c AS (
  SELECT venue, CAST(floor(target_runs / 20) * 20 AS BIGINT) AS target_band,
         winner = CASE WHEN batting_first_team = team1 THEN team2 ELSE team1 END AS chase_won
  FROM (SELECT DISTINCT * FROM stg_matches)
  WHERE target_runs IS NOT NULL AND winner IS NOT NULL AND winner <> 'NA' AND batting_first_team IS NOT NULL
)
SELECT venue, target_band, CAST(COUNT(*) AS BIGINT) AS chases,
       CAST(COUNT(*) FILTER (WHERE chase_won) AS BIGINT) AS chase_wins,
       {rr("COUNT(*) FILTER (WHERE chase_won) * 100", "COUNT(*)", 1)} AS chase_win_pct
FROM c GROUP BY venue, target_band
""")

BOWLER_SPELLS_SQL = with_models(f""",
o AS (
  SELECT match_id, inning, bowler, over_num, COUNT(*) AS balls,
         COUNT(*) FILTER (WHERE {_LEGAL}) AS legal_balls, SUM(total_runs) AS runs, SUM(is_wicket) AS wickets
  FROM int_match_context
  WHERE match_id IS NOT NULL AND inning IS NOT NULL AND bowler IS NOT NULL AND over_num IS NOT NULL
  GROUP BY ALL
),
s AS (
  SELECT *, SUM(CASE WHEN over_num - prev IS NULL OR over_num - prev > 2 THEN 1 ELSE 0 END)
              OVER (PARTITION BY match_id, inning, bowler ORDER BY over_num) AS spell
  FROM (SELECT *, LAG(over_num) OVER (PARTITION BY match_id, inning, bowler ORDER BY over_num) AS prev FROM o)
)
SELECT match_id, inning, bowler, CAST(spell AS BIGINT) AS spell, MIN(over_num) AS first_over,
       MAX(over_num) AS last_over, CAST(COUNT(*) AS BIGINT) AS overs, CAST(SUM(balls) AS BIGINT) AS balls,
       CAST(SUM(runs) AS BIGINT) AS runs_conceded, CAST(SUM(wickets) AS BIGINT) AS wickets,
       {rr("SUM(runs) * 6", "SUM(legal_balls)", 2)} AS economy
FROM s GROUP BY match_id, inning, bowler, spell
""")

VENUE_PHASE_SCORING_SQL = with_models(f"""
SELECT venue, season, match_phase, CAST(COUNT(*) AS BIGINT) AS balls, CAST(SUM(total_runs) AS BIGINT) AS runs,
       CAST(SUM(is_wicket) AS BIGINT) AS wickets,
       {rr("SUM(total_runs) * 6", "COUNT(*)", 2)} AS run_rate,
       {rr("SUM(is_wicket) * 6", "COUNT(*)", 3)} AS wickets_per_over,
       {rr("COUNT(*) FILTER (WHERE is_boundary) * 100", "COUNT(*)", 1)} AS boundary_pct
FROM int_match_context WHERE match_phase IS NOT NULL GROUP BY venue, season, match_phase
""")
