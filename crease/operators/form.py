"""Form and credit tables: matchups, recent innings, net run rate, credit for chases, grounds."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.functions.cricket import count_if, is_legal_ball
from crease.functions.fingerprint import fingerprint
from crease.functions.rounding import ratio_round
from crease.sources.store import materialize


def bowler_matchup_form(deliveries: DataFrame, players: DataFrame) -> DataFrame:
    """Balls, runs, wickets and economy of each bowler against left- and right-handed batters.

    The hand is null for a striker whom the register lacks, or whose entries
    name both hands.  Deliveries are summed by bowler and batter first, so a
    busy batter reaches the join as a few rows.
    """
    hands = players.filter(F.col("batting_hand").isin("left", "right")).groupBy(F.col("name").alias("batter")).agg(
        F.min("batting_hand").alias("batting_hand"), F.max("batting_hand").alias("other")
    ).filter("batting_hand = other").drop("other")
    duels = deliveries.groupBy("bowler", "batter").agg(
        F.count(F.lit(1)).alias("balls"), F.sum("total_runs").alias("runs_conceded"), F.sum("is_wicket").alias("wickets")
    )
    sums = [F.sum(c).alias(c) for c in ("balls", "runs_conceded", "wickets")]
    form = duels.join(hands, "batter", "left").groupBy("bowler", "batting_hand").agg(*sums)
    return form.withColumn("economy", ratio_round(F.col("runs_conceded") * 6, F.col("balls"), 2))


def batter_form(deliveries: DataFrame, matches: DataFrame, innings: int = 10) -> DataFrame:
    """Runs and strike rate of every batter over the latest innings up to each one, by date.

    ``matches`` has one row per match_id.  Innings of matches without a date
    are left out.
    """
    played = deliveries.dropna(subset=["batter", "match_id", "inning"]).groupBy("batter", "match_id", "inning").agg(
        F.coalesce(F.sum("batsman_runs"), F.lit(0)).alias("runs"),
        count_if(F.col("extras_type").isNull() | (F.col("extras_type") != "wides")).alias("balls"),
    )
    dated = played.join(matches.filter("date IS NOT NULL").select("match_id", "date"), "match_id")
    latest = Window.partitionBy("batter").orderBy("date", "match_id", "inning").rowsBetween(1 - innings, Window.currentRow)
    form = dated.select(
        "batter", "match_id", "inning", "date", "runs", "balls",
        F.count(F.lit(1)).over(latest).alias("form_innings"),
        F.sum("runs").over(latest).alias("form_runs"),
        F.sum("balls").over(latest).alias("form_balls"),
    )
    return form.withColumn("form_strike_rate", ratio_round(F.col("form_runs") * 100, F.col("form_balls"), 1))


def net_run_rate(matches: DataFrame, deliveries_raw: DataFrame) -> DataFrame:
    """Runs an over scored less runs an over conceded, for every team and season of league matches.

    ``matches`` has one row per match_id.  Matches without a result, or with a
    rain-adjusted target, do not count.  A side that is all out is charged
    the full 120 balls.
    """
    first = F.col("batting_first_team")
    league = matches.filter("match_type = 'League' AND method IS NULL").dropna(subset=["result", "team1", "team2", "batting_first_team"]).select(
        "match_id", "season", first.alias("first"), F.when(first == F.col("team1"), F.col("team2")).otherwise(F.col("team1")).alias("second")
    )
    # Repeats are told by a fingerprint, so only the columns that count are moved.
    balls = deliveries_raw.filter("match_id IS NOT NULL AND inning IN (1, 2)").select(
        "match_id", "inning", "total_runs", "is_wicket", is_legal_ball(F.col("extras_type")).alias("legal"), *fingerprint(deliveries_raw.columns)
    ).repartition("match_id").distinct()

    def innings(n: int):
        here = F.col("inning") == n
        legal = count_if(here & F.col("legal"))
        out = F.coalesce(F.sum(F.when(here, F.col("is_wicket"))), F.lit(0)) >= 10
        return F.coalesce(F.sum(F.when(here, F.col("total_runs"))), F.lit(0)).alias(f"runs{n}"), F.when(out, 120).otherwise(legal).alias(f"balls{n}")

    scores = league.join(balls.groupBy("match_id").agg(*innings(1), *innings(2)), "match_id", "left").fillna(0, ["runs1", "balls1", "runs2", "balls2"])

    def side(team: str, batted: int, bowled: int):
        names = {"runs_for": f"runs{batted}", "balls_for": f"balls{batted}", "runs_against": f"runs{bowled}", "balls_against": f"balls{bowled}"}
        return F.struct(F.col(team).alias("team"), *[F.col(c).cast("long").alias(name) for name, c in names.items()])

    sides = scores.select("season", F.inline(F.array(side("first", 1, 2), side("second", 2, 1))))
    totals = ["runs_for", "balls_for", "runs_against", "balls_against"]
    table = sides.groupBy("season", "team").agg(*[F.sum(c).alias(c) for c in totals])
    runs_for, balls_for, runs_against, balls_against = map(F.col, totals)
    gap = (runs_for * balls_against - runs_against * balls_for) * 6
    return table.withColumn("net_run_rate", ratio_round(gap, balls_for * balls_against, 3))


def win_probability_added(context: DataFrame, matches: DataFrame) -> DataFrame:
    """How far each batter's balls moved the chasing side's chance of winning, summed by season.

    The chance after a ball is the share of wins among all balls bowled in the
    same state (over, wickets, tens of runs required); after a match's last
    ball it is the outcome.  So the changes of a match add up to its outcome
    less the chance at the start.  ``matches`` has one row per match_id.
    """
    chases = context.filter("inning = 2 AND winner != 'NA'").dropna(subset=["target_runs", "batting_team"])
    chases = chases.join(matches.select("match_id"), "match_id", "left_semi")
    state = F.struct("over_num", "wicket_bucket", F.floor(F.col("runs_required") / 10).alias("tens"))
    won = (F.col("winner") == F.col("batting_team")).cast("int")
    balls = materialize(chases.select("match_id", "ball_number", "batter", "season", won.alias("won"), state.alias("state")))
    chances = balls.groupBy("state").agg(F.avg("won").alias("chance"))
    order = Window.partitionBy("match_id").orderBy("ball_number")
    start = balls.withColumn("place", F.row_number().over(order)).filter("place = 1").agg(F.avg("won").alias("start"))
    judged = balls.join(chances, "state").crossJoin(F.broadcast(start))  # a single row
    last = F.lead("won").over(order).isNull()
    before = F.coalesce(F.lag("chance").over(order), "start")
    moves = judged.select("batter", "season", (F.when(last, F.col("won")).otherwise(F.col("chance")) - before).alias("move"))
    return moves.groupBy("batter", "season").agg(F.count(F.lit(1)).alias("balls"), F.sum("move").alias("win_added"))


def venue_grounds(matches_raw: DataFrame) -> DataFrame:
    """The ground behind every spelling of a venue, with the matches of both.

    A ground's name is what stands before the first comma.  Names that differ
    only in case are one ground, shown by the least of them.
    """
    name = F.regexp_replace(F.substring_index("venue", ",", 1), "(?U)^\\s+|\\s+$", "")
    rows = matches_raw.filter("venue IS NOT NULL").select("venue", "id", name.alias("name"), F.lower(name).alias("key")).distinct()
    venues = rows.groupBy("venue", "key").agg(F.count("id").alias("matches"))
    grounds = rows.groupBy("key").agg(F.min("name").alias("ground"), F.count_distinct("id").alias("ground_matches"))
    return venues.join(grounds, "key").select("venue", "ground", "matches", "ground_matches")
