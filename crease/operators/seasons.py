"""Season-level tables: trends, standings, player records, venue scoring."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.functions.cricket import count_if, is_legal_ball, ordered_pair
from crease.functions.rounding import ratio_round
from crease.plans.marts import first_innings_scores


def phase_run_rates_by_season(ctx: DataFrame) -> DataFrame:
    """Run rate, boundary share and wickets per (season, phase)."""
    agg = ctx.filter(F.col("match_phase").isNotNull()).groupBy("season", "match_phase").agg(
        F.count(F.lit(1)).alias("balls"),
        F.sum("total_runs").alias("runs"),
        F.sum("is_wicket").alias("wickets"),
        count_if(F.col("is_boundary")).alias("_bnd"),
    )
    return agg.select(
        "season", "match_phase", "balls", "runs", "wickets",
        ratio_round(F.col("runs") * 6, F.col("balls"), 2).alias("run_rate"),
        ratio_round(F.col("_bnd") * 100, F.col("balls"), 1).alias("boundary_pct"),
    )


def toss_trend_by_season(matches: DataFrame) -> DataFrame:
    """How often toss winners chose to field, and won decided matches, per season."""
    decided = F.col("winner").isNotNull()
    agg = matches.groupBy("season").agg(
        F.count(F.lit(1)).alias("matches"),
        count_if(F.col("toss_decision") == "field").alias("_field"),
        count_if(decided).alias("decided"),
        count_if(decided & F.col("toss_winner_won")).alias("_toss_won"),
    )
    return agg.select(
        "season", "matches",
        ratio_round(F.col("_field") * 100, F.col("matches"), 1).alias("field_first_pct"),
        "decided",
        ratio_round(F.col("_toss_won") * 100, F.col("decided"), 1).alias("toss_win_pct"),
    )


def team_season_table(matches: DataFrame) -> DataFrame:
    """Played, won, lost, tied and no-result per (season, team) over distinct match rows."""
    rows = matches.distinct().select(
        "season", "winner", "result",
        F.explode(F.array(F.col("team1"), F.col("team2"))).alias("team"),
    )
    agg = rows.groupBy("season", "team").agg(
        F.count(F.lit(1)).alias("played"),
        count_if(F.col("winner") == F.col("team")).alias("won"),
        count_if(F.col("winner").isNull()).alias("no_result"),
        count_if(F.col("result") == "tie").alias("tied"),
    )
    return agg.select(
        "season", "team", "played", "won",
        (F.col("played") - F.col("won") - F.col("no_result")).alias("lost"),
        "tied", "no_result",
    )


def head_to_head_results(matches: DataFrame) -> DataFrame:
    """Matches, wins for each side and no-results between every two teams."""
    a, b = ordered_pair(F.col("team1"), F.col("team2"))
    rows = matches.distinct().filter(F.col("team1").isNotNull() & F.col("team2").isNotNull())
    rows = rows.select(a.alias("team_a"), b.alias("team_b"), "winner")
    return rows.groupBy("team_a", "team_b").agg(
        F.count(F.lit(1)).alias("matches"),
        count_if(F.col("winner") == F.col("team_a")).alias("wins_a"),
        count_if(F.col("winner") == F.col("team_b")).alias("wins_b"),
        count_if(F.col("winner").isNull()).alias("no_result"),
    )


def player_season_batting(ctx: DataFrame) -> DataFrame:
    """Innings, runs, balls, fifties, hundreds, best score and strike rate per (batter, season).

    Two aggregation levels: innings scores per (batter, season, match,
    inning) first, then the season record from those.
    """
    faced = F.col("extras_type").isNull() | (F.col("extras_type") != "wides")
    innings = ctx.groupBy("batter", "season", "match_id", "inning").agg(
        F.sum("batsman_runs").alias("score"),
        count_if(faced).alias("balls"),
    )
    score = F.col("score")
    agg = innings.groupBy("batter", "season").agg(
        F.count(F.lit(1)).alias("innings"),
        F.sum("score").alias("runs"),
        F.sum("balls").alias("balls"),
        count_if(score.between(50, 99)).alias("fifties"),
        count_if(score >= 100).alias("hundreds"),
        F.max("score").alias("highest"),
    )
    return agg.select(
        "batter", "season", "innings", "runs", "balls", "fifties", "hundreds", "highest",
        ratio_round(F.col("runs") * 100, F.col("balls"), 2).alias("strike_rate"),
    )


def venue_season_scoring(ctx: DataFrame) -> DataFrame:
    """First-innings totals per (venue, season): matches, mean, lowest, highest."""
    scores = first_innings_scores(ctx)
    attrs = ctx.select(F.col("match_id").alias("_mid"), "venue", "season").distinct()
    joined = scores.join(attrs, F.col("match_id").eqNullSafe(F.col("_mid")), "inner").select(
        "venue", "season", "match_id", F.col("first_innings_score").alias("score")
    )
    agg = joined.groupBy("venue", "season").agg(
        F.count_distinct("match_id").alias("matches"),
        F.sum("score").alias("_sum"),
        F.count("score").alias("_n"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
    )
    return agg.select(
        "venue", "season", "matches",
        ratio_round(F.col("_sum"), F.col("_n"), 1).alias("avg_score"),
        "min_score", "max_score",
    )


def dismissal_kind_shares(ctx: DataFrame) -> DataFrame:
    """Count and share of each dismissal kind among a season's wicket rows."""
    agg = ctx.filter(F.col("is_wicket") == 1).groupBy("season", "dismissal_kind").agg(
        F.count(F.lit(1)).alias("wickets")
    )
    season_total = F.sum("wickets").over(Window.partitionBy("season"))
    return agg.select(
        "season", "dismissal_kind", "wickets",
        ratio_round(F.col("wickets") * 100, season_total, 1).alias("pct"),
    )


def bowler_season_stats(ctx: DataFrame) -> DataFrame:
    """Season bowling record over all phases, with the share of death-over balls."""
    agg = ctx.groupBy("bowler", "season").agg(
        F.count(F.lit(1)).alias("balls"),
        count_if(is_legal_ball(F.col("extras_type"))).alias("legal_balls"),
        F.sum("total_runs").alias("runs_conceded"),
        F.sum("is_wicket").alias("wickets"),
        count_if(F.col("match_phase") == "death").alias("_death"),
    )
    return agg.select(
        "bowler", "season", "balls", "legal_balls", "runs_conceded", "wickets",
        ratio_round(F.col("runs_conceded") * 6, F.col("balls"), 2).alias("economy"),
        ratio_round(F.col("_death") * 100, F.col("balls"), 1).alias("death_pct"),
    )


def partnership_stands(ctx: DataFrame) -> DataFrame:
    """Every stand between two wickets in every innings, with its pair, runs and balls.

    The context's ball_number is the row's position in innings order, so the
    first and last row of a stand are min_by/max_by on it: one aggregation,
    no second window.
    """
    stand = (F.col("wickets_fallen") - F.col("is_wicket") + 1).alias("stand")
    rows = ctx.select("match_id", "inning", stand, "batter", "non_striker", "total_runs",
                      "is_wicket", "ball_number")
    agg = rows.groupBy("match_id", "inning", "stand").agg(
        F.min_by(F.struct("batter", "non_striker"), F.col("ball_number")).alias("_first"),
        F.max_by(F.col("is_wicket"), F.col("ball_number")).alias("_last_wicket"),
        F.sum("total_runs").alias("runs"),
        F.count(F.lit(1)).alias("balls"),
    )
    a, b = ordered_pair(F.col("_first.batter"), F.col("_first.non_striker"))
    return agg.select(
        "match_id", "inning", "stand", a.alias("player_a"), b.alias("player_b"), "runs", "balls",
        F.coalesce(F.col("_last_wicket") == 1, F.lit(False)).alias("ended_by_wicket"),
    )


def bowler_vs_team(ctx: DataFrame) -> DataFrame:
    """Each bowler against each batting side per season: balls, runs, wickets, economy, strike rate."""
    agg = ctx.groupBy("bowler", "batting_team", "season").agg(
        F.count(F.lit(1)).alias("balls"),
        count_if(is_legal_ball(F.col("extras_type"))).alias("legal_balls"),
        F.sum("total_runs").alias("runs_conceded"),
        F.sum("is_wicket").alias("wickets"),
    )
    return agg.select(
        "bowler", "batting_team", "season", "balls", "legal_balls", "runs_conceded", "wickets",
        ratio_round(F.col("runs_conceded") * 6, F.col("legal_balls"), 2).alias("economy"),
        ratio_round(F.col("legal_balls"), F.col("wickets"), 1).alias("balls_per_wicket"),
    )


def chase_outcome_by_target_band(matches: DataFrame, band: int = 20) -> DataFrame:
    """Win rate of chasing sides by venue and target band over distinct decided chases."""
    chases = matches.distinct().filter(
        F.col("target_runs").isNotNull() & F.col("winner").isNotNull() & (F.col("winner") != "NA")
        & F.col("batting_first_team").isNotNull()
    )
    chasing = F.when(F.col("batting_first_team") == F.col("team1"), F.col("team2")).otherwise(F.col("team1"))
    rows = chases.select(
        "venue",
        (F.floor(F.col("target_runs") / band) * band).cast("long").alias("target_band"),
        (F.col("winner") == chasing).alias("chase_won"),
    )
    agg = rows.groupBy("venue", "target_band").agg(
        F.count(F.lit(1)).alias("chases"),
        count_if(F.col("chase_won")).alias("chase_wins"),
    )
    return agg.select(
        "venue", "target_band", "chases", "chase_wins",
        ratio_round(F.col("chase_wins") * 100, F.col("chases"), 1).alias("chase_win_pct"),
    )


def bowler_spells(deliveries: DataFrame, matches: DataFrame, max_gap: int = 2) -> DataFrame:
    """Each bowler's spells within an innings and their economy.

    A spell is a run of the bowler's overs in which each over comes at most
    ``max_gap`` overs after the previous one (bowlers alternate ends, so an
    unbroken spell bowls every second over).  Overs are aggregated first,
    where the deliveries are read; the spell windows then run over at most a
    handful of rows per bowler.  A spell counts once for each row of its
    match, as the match's deliveries do.
    """
    copies = matches.groupBy("match_id").agg(F.count(F.lit(1)).alias("copies"))
    overs = deliveries.filter(
        F.col("match_id").isNotNull() & F.col("inning").isNotNull()
        & F.col("bowler").isNotNull() & F.col("over_num").isNotNull()
    ).groupBy("match_id", "inning", "bowler", "over_num").agg(
        F.count(F.lit(1)).alias("balls"),
        count_if(is_legal_ball(F.col("extras_type"))).alias("legal_balls"),
        F.sum("total_runs").alias("runs"),
        F.sum("is_wicket").alias("wickets"),
    )
    w = Window.partitionBy("match_id", "inning", "bowler").orderBy("over_num")
    gap = F.col("over_num") - F.lag("over_num").over(w)
    starts = overs.select("*", F.when(gap.isNull() | (gap > max_gap), 1).otherwise(0).alias("_start"))
    spells = starts.select(
        "*", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("long").alias("spell")
    )
    agg = spells.groupBy("match_id", "inning", "bowler", "spell").agg(
        F.min("over_num").alias("first_over"),
        F.max("over_num").alias("last_over"),
        F.count(F.lit(1)).alias("overs"),
        F.sum("balls").alias("balls"),
        F.sum("legal_balls").alias("legal_balls"),
        F.sum("runs").alias("runs_conceded"),
        F.sum("wickets").alias("wickets"),
    )
    times = F.coalesce("copies", F.lit(1))
    return agg.join(copies, "match_id", "left").select(
        "match_id", "inning", "bowler", "spell", "first_over", "last_over", "overs",
        *[(F.col(c) * times).alias(c) for c in ("balls", "runs_conceded", "wickets")],
        ratio_round(F.col("runs_conceded") * 6, F.col("legal_balls"), 2).alias("economy"),
    )


def venue_phase_scoring(ctx: DataFrame) -> DataFrame:
    """Run rate, wickets per over and boundary share per (venue, season, phase)."""
    agg = ctx.filter(F.col("match_phase").isNotNull()).groupBy("venue", "season", "match_phase").agg(
        F.count(F.lit(1)).alias("balls"),
        F.sum("total_runs").alias("runs"),
        F.sum("is_wicket").alias("wickets"),
        count_if(F.col("is_boundary")).alias("_bnd"),
    )
    return agg.select(
        "venue", "season", "match_phase", "balls", "runs", "wickets",
        ratio_round(F.col("runs") * 6, F.col("balls"), 2).alias("run_rate"),
        ratio_round(F.col("wickets") * 6, F.col("balls"), 3).alias("wickets_per_over"),
        ratio_round(F.col("_bnd") * 100, F.col("balls"), 1).alias("boundary_pct"),
    )
