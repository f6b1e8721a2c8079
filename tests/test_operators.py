"""Cards, season tables, readouts and checks against the DuckDB reference SQL."""

import pytest

from crease import jobs
from crease.operators import reference_sql as ref
from crease.operators import seasons
from tests.compare import assert_same_rows
from tests.conftest import duck

CASES = [
    ("innings_summary", ref.INNINGS_SUMMARY_SQL),
    ("batting_scorecard", ref.BATTING_SCORECARD_SQL),
    ("bowling_scorecard", ref.BOWLING_SCORECARD_SQL),
    ("batter_vs_bowler", ref.BATTER_VS_BOWLER_SQL),
    ("phase_run_rates_by_season", ref.PHASE_RUN_RATES_BY_SEASON_SQL),
    ("toss_trend_by_season", ref.TOSS_TREND_BY_SEASON_SQL),
    ("team_season_table", ref.TEAM_SEASON_TABLE_SQL),
    ("head_to_head_results", ref.HEAD_TO_HEAD_RESULTS_SQL),
    ("player_season_batting", ref.PLAYER_SEASON_BATTING_SQL),
    ("venue_season_scoring", ref.VENUE_SEASON_SCORING_SQL),
    ("dismissal_kind_shares", ref.DISMISSAL_KIND_SHARES_SQL),
    ("bowler_season_stats", ref.BOWLER_SEASON_STATS_SQL),
    ("partnership_stands", ref.PARTNERSHIP_STANDS_SQL),
    ("top_death_economy", ref.TOP_DEATH_ECONOMY_SQL),
    ("top_pressure_index", ref.TOP_PRESSURE_INDEX_SQL),
    ("top_toss_dependency", ref.TOP_TOSS_DEPENDENCY_SQL),
    ("top_partnerships", ref.TOP_PARTNERSHIPS_SQL),
    ("top_partnership_players", ref.TOP_PARTNERSHIP_PLAYERS_SQL),
    ("toss_decision_share", ref.TOSS_DECISION_SHARE_SQL),
    ("check_unique_match_id", ref.CHECK_UNIQUE_MATCH_ID_SQL),
    ("check_unique_delivery_id", ref.CHECK_UNIQUE_DELIVERY_ID_SQL),
    ("check_not_null", ref.CHECK_NOT_NULL_SQL),
    ("check_accepted_phase", ref.CHECK_ACCEPTED_PHASE_SQL),
    ("check_orphan_deliveries", ref.CHECK_ORPHAN_DELIVERIES_SQL),
    ("check_target_consistency", ref.CHECK_TARGET_CONSISTENCY_SQL),
    ("run_data_tests", ref.RUN_DATA_TESTS_SQL),
    ("deliveries_rule_violations", ref.DELIVERIES_RULE_VIOLATIONS_SQL),
    ("feed_lateness_report", ref.FEED_LATENESS_REPORT_SQL),
    ("feed_archive_reconcile", ref.FEED_ARCHIVE_RECONCILE_SQL),
    ("bowler_vs_team", ref.BOWLER_VS_TEAM_SQL),
    ("chase_outcome_by_target_band", ref.CHASE_OUTCOME_BY_TARGET_BAND_SQL),
    ("bowler_spells", ref.BOWLER_SPELLS_SQL),
    ("venue_phase_scoring", ref.VENUE_PHASE_SCORING_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_reference_on_odd_rows(spark, odd_dir, name, sql):
    df = getattr(jobs, name)(spark, odd_dir)
    assert_same_rows(df, duck(odd_dir), sql)


def test_spells_count_once_for_each_row_of_their_match(spark):
    balls = [(1, 1, "B", over, None, 2, 0) for over in (1, 3, 9)] + [(2, 1, "B", 1, "wides", 1, 0)]
    deliveries = spark.createDataFrame(balls, "match_id long, inning long, bowler string, over_num long, extras_type string, total_runs long, is_wicket long")
    matches = spark.createDataFrame([(1,), (1,)], "match_id long")
    found = seasons.bowler_spells(deliveries, matches).select("match_id", "spell", "overs", "balls", "runs_conceded", "economy")
    assert sorted(tuple(r) for r in found.collect()) == [(1, 1, 2, 4, 8, 12.0), (1, 2, 1, 2, 4, 12.0), (2, 1, 1, 1, 1, None)]
