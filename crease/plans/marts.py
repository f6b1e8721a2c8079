"""The five leaderboards built on the context table, and the steps inside them.

Every mart is a partial/final hash aggregate over the context table followed
by a cut-off on the sample size and ranks over the (small) qualifying rows.
Ranks use ``with_rank``, which avoids a single-task global window.
Rates are rounded exactly from integer numerators (see ``functions.rounding``).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.functions.cricket import count_if, ordered_pair
from crease.functions.ranking import with_rank
from crease.functions.rounding import (
    decimal_round,
    ratio_round,
    ratio_round_units,
    units_to_double,
)
from crease.sources.store import keep, materialize

SITUATION = ["match_phase", "wicket_bucket", "inning"]


# ---------------------------------------------------------------- death bowling

def death_bowler_stats(ctx: DataFrame, min_balls: int = 300) -> DataFrame:
    """Per bowler in death overs: totals, rounded rates kept as integer units."""
    death = ctx.filter(F.col("match_phase") == "death")
    agg = death.groupBy("bowler").agg(
        F.count(F.lit(1)).alias("balls_bowled"),
        F.sum("total_runs").alias("runs_conceded"),
        F.sum("is_wicket").alias("wickets"),
        count_if(F.col("is_dot_ball")).alias("dots"),
        count_if(F.col("is_boundary")).alias("boundaries"),
        F.count_distinct("match_id").alias("matches"),
        F.count_distinct("season").alias("seasons_played"),
    ).filter(F.col("balls_bowled") >= min_balls)
    n = F.col("balls_bowled")
    return agg.select(
        "*",
        ratio_round_units(F.col("runs_conceded") * 6, n, 2).alias("_econ_u"),
        ratio_round_units(F.col("wickets") * 6, n, 3).alias("_wpo_u"),
        ratio_round_units(F.col("dots") * 100, n, 1).alias("_dot_u"),
        ratio_round_units(F.col("boundaries") * 100, n, 1).alias("_bnd_u"),
    ).select(
        "*",
        units_to_double("_econ_u", 2).alias("economy_rate"),
        units_to_double("_wpo_u", 3).alias("wickets_per_over"),
        units_to_double("_dot_u", 1).alias("dot_ball_pct"),
        units_to_double("_bnd_u", 1).alias("boundary_pct"),
        ratio_round(n, F.lit(6), 1).alias("overs_bowled"),
        # (1 - e/12)*40 + (d/100)*35 + (w/1.5)*25 with e, d, w the rounded
        # rates, as one exact fraction over 600 of their integer units.
        ratio_round(
            F.lit(24000) - F.col("_econ_u") * 20 + F.col("_dot_u") * 21 + F.col("_wpo_u") * 10,
            F.lit(600),
            1,
        ).alias("death_rating"),
    )


DEATH_BOWLING_COLUMNS = [
    "economy_rank", "bowler", "overs_bowled", "runs_conceded", "wickets",
    "economy_rate", "wickets_per_over", "dot_ball_pct", "boundary_pct",
    "death_rating", "matches", "seasons_played",
]


def death_bowling(ctx: DataFrame, min_balls: int = 300) -> DataFrame:
    """Death-over bowling leaderboard ranked by economy (ascending)."""
    stats = materialize(death_bowler_stats(ctx, min_balls))
    ranked = with_rank(stats, "economy_rate", "economy_rank")
    return ranked.select(*DEATH_BOWLING_COLUMNS).orderBy(
        F.col("economy_rank").asc(), F.col("bowler").asc_nulls_first()
    )


def bowler_secondary_ranks(ctx: DataFrame, min_balls: int = 300) -> DataFrame:
    """Rank of each qualifying death bowler by dot-ball share and by wickets per over."""
    stats = materialize(death_bowler_stats(ctx, min_balls).select("bowler", "dot_ball_pct", "wickets_per_over"))
    ranked = with_rank(stats, "dot_ball_pct", "dot_ball_rank", descending=True)
    ranked = with_rank(ranked, "wickets_per_over", "wicket_rank", descending=True)
    return ranked.select("bowler", "dot_ball_pct", "wickets_per_over", "dot_ball_rank", "wicket_rank")


# ------------------------------------------------------------- pressure batting

def pressure_side_stats(ctx: DataFrame) -> DataFrame:
    """Chase rows per (batter, is_pressure_ball): runs, balls, dismissals, dots."""
    return (
        ctx.filter(F.col("inning") == 2)
        .groupBy("batter", "is_pressure_ball")
        .agg(
            F.sum("batsman_runs").alias("runs"),
            F.count(F.lit(1)).alias("balls_faced"),
            F.sum("is_wicket").alias("dismissals"),
            count_if(F.col("is_dot_ball")).alias("dots"),
        )
    )


def pressure_normal_split(ctx: DataFrame, min_balls: int = 200) -> DataFrame:
    """Qualifying (batter, pressure flag) sides with their strike rate and dot share."""
    s = pressure_side_stats(ctx).filter(F.col("balls_faced") >= min_balls)
    n = F.col("balls_faced")
    return s.select(
        "batter", "is_pressure_ball", "runs", "balls_faced", "dismissals",
        ratio_round(F.col("runs") * 100, n, 1).alias("strike_rate"),
        ratio_round(F.col("dots") * 100, n, 1).alias("dot_ball_pct"),
    )


PRESSURE_BATTING_COLUMNS = [
    "batter", "pressure_runs", "pressure_balls", "pressure_sr", "normal_sr",
    "sr_under_pressure", "pressure_index", "pressure_dot_pct",
    "pressure_dismissals", "normal_runs", "normal_balls", "pressure_rank",
]


def pressure_batting(ctx: DataFrame, min_balls: int = 200) -> DataFrame:
    """Chase strike rate under pressure against normal play, both sides qualifying.

    Both sides come from one conditional aggregate per batter, so the
    per-side statistics are never joined back to themselves.
    """
    chase = ctx.filter((F.col("inning") == 2) & F.col("batter").isNotNull())
    p = F.col("is_pressure_ball")

    def side(pred, value):
        return F.sum(F.when(pred, value)).cast("long")

    agg = chase.groupBy("batter").agg(
        side(p, F.col("batsman_runs")).alias("pressure_runs"),
        count_if(p).alias("pressure_balls"),
        side(p, F.col("is_wicket")).alias("pressure_dismissals"),
        count_if(p & F.col("is_dot_ball")).alias("_p_dots"),
        side(~p, F.col("batsman_runs")).alias("normal_runs"),
        count_if(~p).alias("normal_balls"),
    ).filter((F.col("pressure_balls") >= min_balls) & (F.col("normal_balls") >= min_balls))
    psr = ratio_round_units(F.col("pressure_runs") * 100, F.col("pressure_balls"), 1)
    nsr = ratio_round_units(F.col("normal_runs") * 100, F.col("normal_balls"), 1)
    out = agg.select(
        "*", psr.alias("_psr_u"), nsr.alias("_nsr_u"),
    ).select(
        "*",
        units_to_double("_psr_u", 1).alias("pressure_sr"),
        units_to_double("_nsr_u", 1).alias("normal_sr"),
        units_to_double(F.col("_psr_u") - F.col("_nsr_u"), 1).alias("sr_under_pressure"),
        ratio_round(F.col("_psr_u"), F.col("_nsr_u"), 2).alias("pressure_index"),
        ratio_round(F.col("_p_dots") * 100, F.col("pressure_balls"), 1).alias("pressure_dot_pct"),
    )
    ranked = with_rank(materialize(out), "pressure_index", "pressure_rank", descending=True, nulls_last=True)
    return ranked.select(*PRESSURE_BATTING_COLUMNS).orderBy(
        F.col("pressure_index").desc_nulls_last(), F.col("batter").asc()
    )


# ------------------------------------------------------------------ venue bias

def first_innings_scores(ctx: DataFrame) -> DataFrame:
    """Runs of inning 1 per match_id (extras included; copies counted)."""
    return (
        ctx.filter(F.col("inning") == 1)
        .groupBy("match_id")
        .agg(F.sum("total_runs").alias("first_innings_score"))
    )


VENUE_BIAS_COLUMNS = [
    "venue", "matches_played", "avg_first_innings_score", "toss_win_pct",
    "bat_first_win_pct", "field_first_pct", "chose_bat", "chose_field",
    "toss_impact_rank", "ground_type",
]


def venue_stats(matches: DataFrame, ctx: DataFrame, min_matches: int = 10) -> DataFrame:
    """Per venue with enough decided matches: counts, rates, ground label (no rank).

    Innings totals are reduced to one row per match before the join.
    """
    decided = matches.filter(F.col("winner").isNotNull()).select(
        "venue", "match_id", "toss_decision", "toss_winner_won",
        F.coalesce(F.col("batting_first_team") == F.col("winner"), F.lit(False)).alias("bat_first_won"),
    )
    scores = first_innings_scores(ctx)
    joined = decided.join(scores, on="match_id", how="left")
    agg = joined.groupBy("venue").agg(
        F.count(F.lit(1)).alias("matches_played"),
        F.sum("first_innings_score").alias("_score_sum"),
        F.count("first_innings_score").alias("_score_n"),
        count_if(F.col("toss_winner_won")).alias("_toss_won"),
        count_if(F.col("bat_first_won")).alias("_bat_first_won"),
        count_if(F.col("toss_decision") == "bat").alias("chose_bat"),
        count_if(F.col("toss_decision") == "field").alias("chose_field"),
    ).filter(F.col("matches_played") >= min_matches)
    n = F.col("matches_played")
    bat_u = ratio_round_units(F.col("_bat_first_won") * 100, n, 1)
    out = agg.select(
        "venue", "matches_played",
        ratio_round(F.col("_score_sum"), F.col("_score_n"), 1).alias("avg_first_innings_score"),
        ratio_round(F.col("_toss_won") * 100, n, 1).alias("toss_win_pct"),
        units_to_double(bat_u, 1).alias("bat_first_win_pct"),
        ratio_round(F.col("chose_field") * 100, n, 1).alias("field_first_pct"),
        "chose_bat", "chose_field",
        F.when(bat_u >= 550, "Bat first ground")
        .when(bat_u <= 450, "Chase ground")
        .otherwise("Neutral")
        .alias("ground_type"),
    )
    return out


def venue_bias(matches: DataFrame, ctx: DataFrame, min_matches: int = 10) -> DataFrame:
    """Toss and bat-first advantage per venue over decided matches, ranked by toss win share."""
    out = venue_stats(matches, ctx, min_matches)
    ranked = with_rank(materialize(out), "toss_win_pct", "toss_impact_rank", descending=True)
    return ranked.select(*VENUE_BIAS_COLUMNS).orderBy(
        F.col("toss_win_pct").desc(), F.col("venue").asc_nulls_first()
    )


# ---------------------------------------------------------------- partnerships

PARTNERSHIP_COLUMNS = [
    "player_a", "player_b", "matches_together", "balls_together",
    "runs_together", "partnership_sr", "run_rate", "dot_ball_pct",
    "boundary_pct", "powerplay_runs", "middle_runs", "death_runs",
    "seasons_together", "runs_rank", "sr_rank",
]


def with_pair(ctx: DataFrame) -> DataFrame:
    a, b = ordered_pair(F.col("batter"), F.col("non_striker"))
    return ctx.select(a.alias("player_a"), b.alias("player_b"), *ctx.columns)


def partnership_stats(ctx: DataFrame, min_matches: int = 10) -> DataFrame:
    pairs = with_pair(ctx)
    phase = F.col("match_phase")
    runs = F.col("total_runs")

    def phase_runs(name):
        return F.sum(F.when(phase == name, runs).otherwise(F.lit(0))).cast("long")

    agg = pairs.groupBy("player_a", "player_b").agg(
        F.count_distinct("match_id").alias("matches_together"),
        F.count(F.lit(1)).alias("balls_together"),
        F.sum("total_runs").alias("runs_together"),
        count_if(F.col("is_dot_ball")).alias("_dots"),
        count_if(F.col("is_boundary")).alias("_bounds"),
        phase_runs("powerplay").alias("powerplay_runs"),
        phase_runs("middle").alias("middle_runs"),
        phase_runs("death").alias("death_runs"),
        F.count_distinct("season").alias("seasons_together"),
    ).filter(F.col("matches_together") >= min_matches)
    n = F.col("balls_together")
    r = F.col("runs_together")
    return agg.select(
        "player_a", "player_b", "matches_together", "balls_together", "runs_together",
        ratio_round(r * 100, n, 1).alias("partnership_sr"),
        ratio_round(r * 6, n, 2).alias("run_rate"),
        ratio_round(F.col("_dots") * 100, n, 1).alias("dot_ball_pct"),
        ratio_round(F.col("_bounds") * 100, n, 1).alias("boundary_pct"),
        "powerplay_runs", "middle_runs", "death_runs", "seasons_together",
    )


def partnerships(ctx: DataFrame, min_matches: int = 10) -> DataFrame:
    """Lifetime record of each order-free batting pair with enough matches together."""
    stats = materialize(partnership_stats(ctx, min_matches))
    ranked = with_rank(stats, "runs_together", "runs_rank", descending=True)
    ranked = with_rank(ranked, "partnership_sr", "sr_rank", descending=True)
    return ranked.select(*PARTNERSHIP_COLUMNS).orderBy(
        F.col("runs_together").desc(),
        F.col("player_a").asc_nulls_first(),
        F.col("player_b").asc_nulls_first(),
    )


# ------------------------------------------------------------------------- VAR

def situation_baselines(ctx: DataFrame) -> DataFrame:
    """Mean runs off the bat per ball in each (phase, wicket bucket, inning)."""
    return (
        ctx.filter(F.col("match_phase").isNotNull())
        .groupBy(*SITUATION)
        .agg(
            (F.sum("batsman_runs") / F.count(F.lit(1))).alias("avg_runs_per_ball"),
            F.count(F.lit(1)).alias("sample_size"),
        )
    )


def _situated(ctx: DataFrame) -> DataFrame:
    return ctx.filter(
        F.col("match_phase").isNotNull()
        & F.col("wicket_bucket").isNotNull()
        & F.col("inning").isNotNull()
    )


def delivery_runs_above_average(ctx: DataFrame) -> DataFrame:
    """Per delivery: runs off the bat minus its situation's mean (unrounded).

    The deliveries are stored first, so that the game state is computed once
    for the means and the rows.
    """
    rows = keep(_situated(ctx).select("delivery_id", "batter", "season", "match_id", *SITUATION, "batsman_runs"), "situated-deliveries")
    base = (
        rows.groupBy(*SITUATION)
        .agg((F.sum("batsman_runs") / F.count(F.lit(1))).alias("avg_runs_per_ball"))
    )
    # One row for each phase, wicket bucket and innings number, however many deliveries.
    joined = rows.join(F.broadcast(base), on=SITUATION, how="inner")
    return joined.select(
        "delivery_id", "batter", "season", "match_id", "match_phase", "wicket_bucket",
        "inning", "batsman_runs", "avg_runs_per_ball",
        (F.col("batsman_runs") - F.col("avg_runs_per_ball")).alias("runs_above_avg"),
    )


def season_var(ctx: DataFrame, min_balls: int = 200) -> DataFrame:
    """Per (batter, season) with enough balls: summed residuals, balls, runs, matches.

    The rows are first reduced to (batter, season, match, situation) cells.
    Baselines come from the cells, and each residual sum is taken exactly as
    the sum over cells of r - c * S / N in decimal arithmetic, so the rounded
    VAR does not depend on partitioning or summation order.  The cells are
    stored, so the game state is computed once for both uses.
    """
    rows = _situated(ctx)
    cells = materialize(rows.groupBy("batter", "season", "match_id", *SITUATION).agg(
        F.count(F.lit(1)).alias("c"),
        F.count("batsman_runs").alias("k"),
        F.sum("batsman_runs").alias("r"),
    ))
    # Mean runs off the bat per situation over the balls where they are known.
    base = cells.groupBy(*SITUATION).agg(
        F.sum("k").alias("N"),
        F.sum("r").alias("S"),
    )
    joined = cells.join(F.broadcast(base), on=SITUATION, how="inner")
    dec = "decimal(20,0)"
    expected = (F.col("k") * F.col("S")).cast(dec) / F.col("N").cast(dec)
    term = F.col("r").cast(dec) - expected
    per_season = joined.groupBy("batter", "season").agg(
        F.sum(term).alias("_var_exact"),
        F.sum("c").alias("balls_faced"),
        F.sum("k").alias("_known"),
        F.sum("r").alias("actual_runs"),
        F.count_distinct("match_id").alias("matches"),
    ).filter(F.col("balls_faced") >= min_balls)
    return per_season.select(
        "batter", "season",
        decimal_round(F.col("_var_exact"), 1).alias("var_runs"),
        "balls_faced", "actual_runs",
        ratio_round(F.col("actual_runs") * 100, F.col("_known"), 1).alias("strike_rate"),
        "matches",
    )


VAR_COLUMNS = [
    "batter", "season", "var_runs", "balls_faced", "actual_runs", "strike_rate",
    "matches", "career_var", "career_balls", "career_runs", "seasons_played",
    "season_var_rank", "career_var_rank",
]


def career_var(seasons: DataFrame) -> DataFrame:
    """Career totals per batter over its qualifying seasons (already-rounded VAR summed)."""
    return seasons.groupBy("batter").agg(
        F.sum(F.col("var_runs").cast("decimal(20,1)")).alias("_cv"),
        F.sum("balls_faced").alias("career_balls"),
        F.sum("actual_runs").alias("career_runs"),
        F.count_distinct("season").alias("seasons_played"),
    ).select(
        "batter",
        decimal_round(F.col("_cv"), 1).alias("career_var"),
        "career_balls", "career_runs", "seasons_played",
    )


def value_above_replacement(ctx: DataFrame, min_balls: int = 200) -> DataFrame:
    """Season and career VAR of every batter with a qualifying season."""
    seasons = materialize(season_var(ctx, min_balls).filter(F.col("batter").isNotNull()))
    career = career_var(seasons)
    joined = seasons.join(career, on="batter", how="inner")
    ranked = with_rank(joined, "var_runs", "season_var_rank", descending=True, partition_by=["season"])
    ranked = with_rank(ranked, "career_var", "career_var_rank", descending=True)
    return ranked.select(*VAR_COLUMNS).orderBy(
        F.col("season").asc_nulls_first(), F.col("season_var_rank").asc(), F.col("batter").asc()
    )
