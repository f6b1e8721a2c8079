"""Game state after every delivery (the enriched context table).

Plan shape: deliveries LEFT JOIN match attributes on match_id, then one
window partitioned by innings.  Deliveries without a match id would all meet
in one innings, so they skip the join and are summed in pieces.  All four running values share one window
spec, so Spark builds a single exchange, sort and Window node.  The join
output is already hash-partitioned by match_id, which satisfies the
window's clustering on (match_id, inning), so the fact table is shuffled
once.  Join strategy is left to adaptive execution: the match table grows
with the data, so it is broadcast only when its measured size is small.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.functions.cricket import flag
from crease.functions.rounding import ratio_round
from crease.plans.staging import DELIVERY_LABELS, STG_DELIVERIES_COLUMNS

MATCH_ATTRIBUTES = [
    "target_runs", "batting_first_team", "winner", "toss_winner",
    "toss_decision", "venue", "season",
]

STATE_COLUMNS = [
    "runs_so_far", "wickets_fallen", "ball_number", "balls_remaining",
    "runs_required", "required_run_rate", "current_run_rate",
    "is_pressure_ball", "wicket_bucket",
]

CONTEXT_COLUMNS = STG_DELIVERIES_COLUMNS + MATCH_ATTRIBUTES + STATE_COLUMNS

INNINGS_KEY = ["match_id", "inning"]

# Order of rows inside an innings: by over and ball, then every other column,
# so that rows sharing (over, ball) still get one fixed order.  Labels that
# follow from other columns never decide it.
_TIE_BREAK = [
    c for c in STG_DELIVERIES_COLUMNS + MATCH_ATTRIBUTES
    if c not in ("delivery_id", "match_id", "inning", "over_num", "ball")
]
INNINGS_ORDER = ["over_num", "ball"] + _TIE_BREAK


def innings_window(partition=INNINGS_KEY, order=INNINGS_ORDER):
    return Window.partitionBy(*partition).orderBy(*[F.col(c).asc_nulls_first() for c in order])


def join_match_attributes(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Every delivery with its match's attributes, ``copies``, the number of match rows that give the same ones, and ``option``.

    ``option`` is the place of these attributes among the different ones of the
    match, in their order.  Rows are sorted by it, so a reader who needs no
    attributes does not move them either.
    """
    attrs = matches.filter("match_id IS NOT NULL").groupBy("match_id", *MATCH_ATTRIBUTES).agg(F.count(F.lit(1)).alias("copies"))
    options = attrs.groupBy("match_id").agg(F.sort_array(F.collect_list(F.struct(*MATCH_ATTRIBUTES, "copies"))).alias("options"))
    options = options.select("match_id", F.posexplode("options").alias("option", "match")).select("match_id", "option", "match.*")
    return deliveries.join(options, on="match_id", how="left").select(
        *STG_DELIVERIES_COLUMNS, *MATCH_ATTRIBUTES, F.coalesce("copies", F.lit(1)).alias("copies"), "option"
    )


def with_innings_state(joined: DataFrame, order=INNINGS_ORDER) -> DataFrame:
    """Running score, wickets and position of every delivery of a known match.

    A delivery counts once for each of its ``copies``; these become rows only
    after the window, so a match id repeated many times does not swell its innings.
    """
    order = [c for c in order if c not in (*MATCH_ATTRIBUTES, *DELIVERY_LABELS)] + ["option"]
    upto = innings_window(order=order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    copies, later = F.col("copies"), F.col("later")  # later: copies that follow this one
    totals = joined.select(
        "*",
        F.sum(F.col("total_runs") * copies).over(upto).alias("runs"),
        F.sum(F.col("is_wicket") * copies).over(upto).alias("wickets"),
        F.sum(copies).over(upto).alias("balls"),
    )
    return totals.withColumn("later", F.explode(F.sequence(F.lit(0).cast("long"), copies - 1))).select(
        *STG_DELIVERIES_COLUMNS,
        *MATCH_ATTRIBUTES,
        (F.col("runs") - F.coalesce("total_runs", F.lit(0)) * later).alias("runs_so_far"),
        (F.col("wickets") - F.coalesce("is_wicket", F.lit(0)) * later).alias("wickets_fallen"),
        (F.col("balls") - later).alias("ball_number"),
    )


def with_state_in_pieces(rows: DataFrame, order=INNINGS_ORDER) -> DataFrame:
    """The same columns for deliveries without a match id, which form one innings per innings number.

    Totals run within each piece (rows that agree in the first two columns of
    the order, as over and ball) and start from those of the earlier pieces, a
    small table, so no task holds the whole innings.
    """
    pieced = rows.withColumn("piece", F.struct("inning", *order[:2]))
    inside = innings_window(["piece"], order[2:]).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = innings_window(["piece.inning"], [f"piece.{c}" for c in order[:2]]).rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieced.groupBy("piece").agg(
        F.sum("total_runs").alias("runs"), F.sum("is_wicket").alias("wickets"), F.count(F.lit(1)).alias("balls")
    )
    earlier = pieces.select("piece", *[F.sum(c).over(before).alias(f"{c}_before") for c in ("runs", "wickets", "balls")])
    totals = pieced.select(
        "*",
        F.sum("total_runs").over(inside).alias("runs"),
        F.sum("is_wicket").over(inside).alias("wickets"),
        F.count(F.lit(1)).over(inside).alias("balls"),
    ).join(earlier, "piece", "left")

    def total(name):
        here, so_far = F.col(name), F.col(f"{name}_before")
        return F.coalesce(here + so_far, here, so_far)

    return totals.select(
        *STG_DELIVERIES_COLUMNS,
        *MATCH_ATTRIBUTES,
        total("runs").alias("runs_so_far"),
        total("wickets").alias("wickets_fallen"),
        total("balls").alias("ball_number"),
    )


def add_chase_state(staged: DataFrame, innings_balls: int = 120, pressure_rate: int = 10) -> DataFrame:
    """Derive the chase and pressure columns from runs_so_far, wickets_fallen, ball_number."""
    inning = F.col("inning")
    target = F.col("target_runs")
    runs = F.col("runs_so_far")
    wickets = F.col("wickets_fallen")
    balls_remaining = F.lit(innings_balls).cast("long") - F.col("ball_number")
    chasing = (inning == 2) & target.isNotNull()
    live_chase = chasing & (balls_remaining > 0)
    needed = target - runs
    chase_pressure = live_chase & (needed * 6 > balls_remaining * pressure_rate)
    early_collapse = (inning == 1) & F.col("ball").between(1, 36) & (wickets >= 3)
    return staged.select(
        *STG_DELIVERIES_COLUMNS,
        *MATCH_ATTRIBUTES,
        "runs_so_far",
        "wickets_fallen",
        "ball_number",
        balls_remaining.alias("balls_remaining"),
        F.when(chasing, needed).alias("runs_required"),
        F.when(live_chase, ratio_round(needed * 6, balls_remaining, 2)).alias("required_run_rate"),
        ratio_round(runs * 6, F.col("ball_number"), 2).alias("current_run_rate"),
        (flag(chase_pressure) | flag(early_collapse)).alias("is_pressure_ball"),
        F.when(wickets.isNotNull(), F.least(wickets, F.lit(5).cast("long"))).alias("wicket_bucket"),
    )


def build_context(
    deliveries: DataFrame,
    matches: DataFrame,
    innings_balls: int = 120,
    pressure_rate: int = 10,
    order=None,
) -> DataFrame:
    """The context table from staged deliveries and staged matches.

    ``order`` replaces the leading (over_num, ball) of the innings order, for
    example ("ball", "over_num") to order by the ball number first.
    """
    keys = INNINGS_ORDER if order is None else list(order) + [c for c in INNINGS_ORDER if c not in order]
    known = F.col("match_id").isNotNull()
    no_match = [F.lit(None).cast(matches.schema[c].dataType).alias(c) for c in MATCH_ATTRIBUTES]
    unknown = with_state_in_pieces(deliveries.filter(~known).select(*STG_DELIVERIES_COLUMNS, *no_match), keys)
    # With a constant null as their id, a filter or join on match_id drops this part of the plan.
    unknown = unknown.withColumn("match_id", F.lit(None).cast("long"))
    state = with_innings_state(join_match_attributes(deliveries.filter(known), matches), keys).unionByName(unknown)
    return add_chase_state(state, innings_balls, pressure_rate)
