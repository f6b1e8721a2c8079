"""Physical plans: one innings window, no Python in the SQL paths, pushdown and pruning."""

from crease import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_context_has_one_window_and_no_python(spark, sf001):
    context = jobs.graph(spark, sf001).context
    assert "Python" not in _plan(context)
    # Deliveries without a match id have windows of their own.
    assert _plan(context.filter("match_id IS NOT NULL")).count("Window [") == 1


def test_marts_run_without_python(spark, sf001):
    g = jobs.graph(spark, sf001)
    for mart in (g.death_bowling(), g.pressure_batting(), g.venue_bias(), g.partnerships(), g.var()):
        assert "Python" not in _plan(mart)


def test_model_queries_store_their_tables(spark, sf001):
    stored = jobs.mart_death_bowling(spark, sf001)
    assert "FileScan parquet" in _plan(stored)
    assert stored.columns[:2] == ["economy_rank", "bowler"]


def test_first_innings_scores_prunes_columns_and_skips_window(spark, sf001):
    plan = _plan(jobs.first_innings_scores(spark, sf001))
    assert "Window [" not in plan
    scan = [line for line in plan.splitlines() if "deliveries_raw" in line][0]
    read_schema = scan.split("ReadSchema: ")[1]
    assert "batter" not in read_schema and "total_runs" in read_schema
    assert "EqualTo(inning,1)" in scan


def test_innings_summary_is_one_aggregate_over_the_scan(spark, sf001):
    plan = _plan(jobs.innings_summary(spark, sf001))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_sum" in plan


def test_rows_are_not_moved_with_attributes_nobody_reads(spark, sf001):
    used = jobs.graph(spark, sf001).context.filter("match_id IS NOT NULL").select("batter", "wicket_bucket")
    sort = [line for line in _plan(used).splitlines() if "Sort [match_id" in line][0]
    assert "over_num" in sort and "venue" not in sort and "is_dot_ball" not in sort
