"""One entry point per query: ``fn(spark, data_dir) -> DataFrame``.

``data_dir`` is a folder holding the raw tables as ``<name>.parquet``.
Each function reads what it needs with declared schemas and returns a lazy
DataFrame (jobs that store tables write them first and return what they
stored).  The functions are thin: the work lives in ``crease.plans``,
``crease.operators`` and ``crease.streaming``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.operators import graph as graph_ops
from crease.operators import feed_reports, form, learning, merge, players, quality, ratings, readouts, scorecards, seasons, sketches
from crease.plans import build, marts
from crease.plans.models import ModelGraph
from crease.streaming import context as stream_ctx
from crease.streaming import feed
from crease.sources.raw import read_deliveries_raw, read_delivery_feed, read_matches_raw, read_players
from crease.sources.store import VersionedTables, new_version, run_folder, shared_root


def graph(spark: SparkSession, data_dir: str) -> ModelGraph:
    return ModelGraph(read_matches_raw(spark, data_dir), read_deliveries_raw(spark, data_dir))


# ------------------------------------------------------------------ the models
#
# Each model query refreshes its own stored table (a new committed version
# under the shared root) and returns what it stored, like running one model
# of the graph; ``build_all_models`` refreshes all eight together.

def _refresh(spark: SparkSession, name: str, df: DataFrame, order=None) -> DataFrame:
    tables = VersionedTables(spark, f"{shared_root(spark)}/crease/models/{name}")
    version = new_version()
    tables.write(version, name, df)
    tables.commit(version)
    stored = tables.read(name, version)
    return stored.orderBy(*order) if order else stored


def stg_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return _refresh(spark, "stg_matches", graph(spark, data_dir).stg_matches)


def stg_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return _refresh(spark, "stg_deliveries", graph(spark, data_dir).stg_deliveries)


def int_match_context(spark: SparkSession, data_dir: str) -> DataFrame:
    return _refresh(spark, "int_match_context", graph(spark, data_dir).context)


def mart_death_bowling(spark: SparkSession, data_dir: str) -> DataFrame:
    return _refresh(spark, "mart_death_bowling", graph(spark, data_dir).death_bowling(),
                    [F.col("economy_rank"), F.col("bowler").asc_nulls_first()])


def mart_pressure_batting(spark: SparkSession, data_dir: str) -> DataFrame:
    return _refresh(spark, "mart_pressure_batting", graph(spark, data_dir).pressure_batting(),
                    [F.col("pressure_index").desc_nulls_last(), F.col("batter")])


def mart_venue_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    return _refresh(spark, "mart_venue_bias", graph(spark, data_dir).venue_bias(),
                    [F.col("toss_win_pct").desc(), F.col("venue").asc_nulls_first()])


def mart_partnerships(spark: SparkSession, data_dir: str) -> DataFrame:
    return _refresh(spark, "mart_partnerships", graph(spark, data_dir).partnerships(),
                    [F.col("runs_together").desc(), F.col("player_a").asc_nulls_first(),
                     F.col("player_b").asc_nulls_first()])


def mart_var(spark: SparkSession, data_dir: str) -> DataFrame:
    return _refresh(spark, "mart_var", graph(spark, data_dir).var(),
                    [F.col("season").asc_nulls_first(), F.col("season_var_rank"), F.col("batter")])


# ------------------------------------------------------- steps inside the marts

def bowler_secondary_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.bowler_secondary_ranks(graph(spark, data_dir).context)


def pressure_normal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.pressure_normal_split(graph(spark, data_dir).context)


def situation_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.situation_baselines(graph(spark, data_dir).context)


def first_innings_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.first_innings_scores(graph(spark, data_dir).context)


def delivery_runs_above_average(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.delivery_runs_above_average(graph(spark, data_dir).context)


# ------------------------------------------------------------- cards and tables

def innings_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return scorecards.innings_summary(read_deliveries_raw(spark, data_dir))


def batting_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return scorecards.batting_scorecard(graph(spark, data_dir).stg_deliveries)


def bowling_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return scorecards.bowling_scorecard(graph(spark, data_dir).stg_deliveries)


def batter_vs_bowler(spark: SparkSession, data_dir: str) -> DataFrame:
    return scorecards.batter_vs_bowler(graph(spark, data_dir).stg_deliveries)


def phase_run_rates_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    return seasons.phase_run_rates_by_season(graph(spark, data_dir).context)


def toss_trend_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    return seasons.toss_trend_by_season(graph(spark, data_dir).stg_matches)


def team_season_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return seasons.team_season_table(graph(spark, data_dir).stg_matches)


def player_season_batting(spark: SparkSession, data_dir: str) -> DataFrame:
    return seasons.player_season_batting(graph(spark, data_dir).context)


def venue_season_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    return seasons.venue_season_scoring(graph(spark, data_dir).context)


def dismissal_kind_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return seasons.dismissal_kind_shares(graph(spark, data_dir).context)


def head_to_head_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return seasons.head_to_head_results(graph(spark, data_dir).stg_matches)


def bowler_season_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return seasons.bowler_season_stats(graph(spark, data_dir).context)


def partnership_stands(spark: SparkSession, data_dir: str) -> DataFrame:
    return seasons.partnership_stands(graph(spark, data_dir).context)


# ------------------------------------------------------------------- readouts

def top_death_economy(spark: SparkSession, data_dir: str) -> DataFrame:
    return readouts.top_death_economy(graph(spark, data_dir).death_bowling())


def top_pressure_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return readouts.top_pressure_index(graph(spark, data_dir).pressure_batting())


def top_toss_dependency(spark: SparkSession, data_dir: str) -> DataFrame:
    return readouts.top_toss_dependency(graph(spark, data_dir).venue_bias())


def top_partnerships(spark: SparkSession, data_dir: str) -> DataFrame:
    return readouts.top_partnerships(graph(spark, data_dir).partnerships())


def season_var_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    return readouts.season_var_leaders(graph(spark, data_dir).var())


def toss_decision_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return readouts.toss_decision_share(graph(spark, data_dir).stg_matches)


def top_partnership_players(spark: SparkSession, data_dir: str) -> DataFrame:
    return readouts.top_partnership_players(graph(spark, data_dir).partnerships())


def career_var_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return readouts.career_var_leaderboard(graph(spark, data_dir).var())


# --------------------------------------------------------------------- checks

def check_unique_match_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_unique(graph(spark, data_dir).stg_matches, "match_id")


def check_unique_delivery_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_unique(graph(spark, data_dir).stg_deliveries, "delivery_id")


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    g = graph(spark, data_dir)
    return quality.check_not_null(g.stg_matches, g.stg_deliveries)


def check_accepted_phase(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_accepted_phase(graph(spark, data_dir).stg_deliveries)


def check_orphan_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_orphan_deliveries(
        read_deliveries_raw(spark, data_dir), read_matches_raw(spark, data_dir)
    )


def check_target_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_target_consistency(
        graph(spark, data_dir).stg_matches, read_deliveries_raw(spark, data_dir)
    )


def run_data_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    g = graph(spark, data_dir)
    return quality.run_data_tests(g.stg_matches, g.stg_deliveries)


def deliveries_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Written to a quarantine table of its own and read back."""
    return _refresh(spark, "deliveries_quarantine", quality.delivery_rule_violations(read_deliveries_raw(spark, data_dir)))


# ------------------------------------------------------ stored, approximate, graph

def build_all_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return build.build_all_models(
        spark,
        read_matches_raw(spark, data_dir),
        read_deliveries_raw(spark, data_dir),
        f"{shared_root(spark)}/crease/build_all_models",
    )


def trusted_build(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Build into ``output``, by default a folder of its own."""
    return build.trusted_build(
        spark, read_matches_raw(spark, data_dir), read_deliveries_raw(spark, data_dir),
        output or f"{shared_root(spark)}/crease/trusted_build",
    )


def _stored_build(spark: SparkSession, data_dir: str, output: str | None) -> str:
    """The folder of the stored build: ``output`` or a new one, where the models are built first if none are stored."""
    root = output or run_folder(spark, "build_all_models")
    if VersionedTables(spark, root).latest() is None:
        build.build_all_models(spark, read_matches_raw(spark, data_dir), read_deliveries_raw(spark, data_dir), root)
    return root


def rebuild_marts(spark: SparkSession, data_dir: str, output: str | None = None, marts: list[str] | None = None) -> DataFrame:
    """Rebuild the marts of the build stored in ``output`` without reading the raw tables."""
    return build.rebuild_marts(spark, _stored_build(spark, data_dir, output), marts)


def test_stored_tables(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Run the data tests on the build stored in ``output``."""
    tables = VersionedTables(spark, _stored_build(spark, data_dir, output))
    version = tables.latest()
    return quality.test_stored_tables(lambda name: tables.read(name, version))


def merge_matches_by_id(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Merge into the match table in ``output``, by default a new one."""
    return merge.merge_matches_by_id(
        spark, graph(spark, data_dir).stg_matches, output or run_folder(spark, "merge_matches_by_id"),
        raw=read_matches_raw(spark, data_dir),
    )


def approx_distinct_batters_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_distinct_batters_by_season(graph(spark, data_dir).context)


def venue_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.venue_score_quantiles(graph(spark, data_dir).context)


def approx_heavy_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    shared_root(spark)
    return sketches.approx_heavy_pairs(graph(spark, data_dir).context)


def partnership_components(spark: SparkSession, data_dir: str) -> DataFrame:
    shared_root(spark)
    return graph_ops.partnership_components(read_deliveries_raw(spark, data_dir))


# ----------------------------------------------------------------- live feed
#
# A streaming job given an ``output`` folder keeps its table and checkpoint
# there, and a later call with the same folder resumes it.  Without one, each
# call starts afresh in a new folder.

def _feed_file(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/delivery_feed.parquet"


def _stream_dirs(spark: SparkSession, job: str, output: str | None):
    run = output.rstrip("/") if output else run_folder(spark, job)
    return f"{run}/table", f"{run}/checkpoint"


def feed_dedupe(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    out, ck = _stream_dirs(spark, "feed_dedupe", output)
    return feed.dedupe_feed(spark, _feed_file(data_dir), out, ck)


def archive_live_balls(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    out, ck = _stream_dirs(spark, "archive_live_balls", output)
    return feed.archive_live_balls(spark, _feed_file(data_dir), read_deliveries_raw(spark, data_dir), out, ck)


def live_scoreboard(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    out, ck = _stream_dirs(spark, "live_scoreboard", output)
    return feed.live_scoreboard(spark, _feed_file(data_dir), out, ck)


def live_innings_state(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    out, ck = _stream_dirs(spark, "live_innings_state", output)
    return feed.live_innings_state(spark, _feed_file(data_dir), out, ck)


def live_pressure_alerts(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    out, ck = _stream_dirs(spark, "live_pressure_alerts", output)
    return feed.live_pressure_alerts(spark, _feed_file(data_dir), graph(spark, data_dir).stg_matches, out, ck)


def feed_event_windows(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    out, ck = _stream_dirs(spark, "feed_event_windows", output)
    return feed.feed_event_windows(spark, _feed_file(data_dir), out, ck)


def feed_lateness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_reports.feed_lateness_report(read_delivery_feed(spark, data_dir))


def feed_archive_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_reports.feed_archive_reconcile(read_delivery_feed(spark, data_dir), read_deliveries_raw(spark, data_dir))


def streaming_context_append(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    out, ck = _stream_dirs(spark, "streaming_context_append", output)
    return stream_ctx.stream_context(
        spark,
        f"{data_dir.rstrip('/')}/deliveries_raw.parquet",
        read_matches_raw(spark, data_dir),
        out,
        ck,
    )


# ------------------------------------------------------------------- learning

def chase_win_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    return learning.chase_win_probability(graph(spark, data_dir).context, run_folder(spark, "chase_win_probability"))


def innings_total_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return learning.innings_total_forecast(graph(spark, data_dir).context, run_folder(spark, "innings_total_forecast"))


def opponent_adjusted_var(spark: SparkSession, data_dir: str) -> DataFrame:
    shared_root(spark)
    return ratings.opponent_adjusted_var(graph(spark, data_dir).context)


def player_rating_elo(spark: SparkSession, data_dir: str) -> DataFrame:
    shared_root(spark)
    g = graph(spark, data_dir)
    return ratings.player_rating_elo(g.context, g.stg_matches)


# ------------------------------------------------------------ further tables

def bowler_vs_team(spark: SparkSession, data_dir: str) -> DataFrame:
    return seasons.bowler_vs_team(graph(spark, data_dir).context)


def chase_outcome_by_target_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return seasons.chase_outcome_by_target_band(graph(spark, data_dir).stg_matches)


# ------------------------------------------------------------ form and credit

def bowler_matchup_form(spark: SparkSession, data_dir: str) -> DataFrame:
    return form.bowler_matchup_form(graph(spark, data_dir).stg_deliveries, read_players(spark, data_dir))


def batter_form(spark: SparkSession, data_dir: str) -> DataFrame:
    g = graph(spark, data_dir)
    return form.batter_form(g.stg_deliveries, merge.unique_matches(g.stg_matches))


def net_run_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    g = graph(spark, data_dir)
    return form.net_run_rate(merge.unique_matches(g.stg_matches), g.deliveries_raw)


def win_probability_added(spark: SparkSession, data_dir: str) -> DataFrame:
    g = graph(spark, data_dir)
    return form.win_probability_added(g.context, merge.unique_matches(g.stg_matches))


def venue_grounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return form.venue_grounds(read_matches_raw(spark, data_dir))


# ------------------------------------------------------------ player records

def bowling_var(spark: SparkSession, data_dir: str) -> DataFrame:
    return players.bowling_var(graph(spark, data_dir).context)


def fielding_record(spark: SparkSession, data_dir: str) -> DataFrame:
    return players.fielding_record(graph(spark, data_dir).context)


def player_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    g = graph(spark, data_dir)
    return players.player_directory(g.stg_deliveries, merge.unique_matches(g.stg_matches), read_players(spark, data_dir))


# ------------------------------------------------- mart steps before ranking

def bowler_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    stats = marts.death_bowler_stats(graph(spark, data_dir).context)
    return stats.select(
        "bowler", "balls_bowled", "overs_bowled", "runs_conceded", "economy_rate", "wickets",
        "wickets_per_over", "dot_ball_pct", "boundary_pct", "matches", "seasons_played",
    )


def venue_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    g = graph(spark, data_dir)
    return marts.venue_stats(g.stg_matches, g.context)


def partnership_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.partnership_stats(graph(spark, data_dir).context)


def season_var(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.season_var(graph(spark, data_dir).context)


def career_var(spark: SparkSession, data_dir: str) -> DataFrame:
    seasons = marts.season_var(graph(spark, data_dir).context).filter("batter IS NOT NULL")
    return marts.career_var(seasons)


def bowler_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    g = graph(spark, data_dir)
    return seasons.bowler_spells(g.stg_deliveries, g.stg_matches)


def venue_phase_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    return seasons.venue_phase_scoring(graph(spark, data_dir).context)
