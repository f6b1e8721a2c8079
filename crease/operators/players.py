"""Records of single players that no batting or bowling card shows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.functions.cricket import count_if
from crease.functions.rounding import decimal_round
from crease.sources.store import keep

SITUATION = ["season", "match_phase", "wicket_bucket", "inning"]


def bowling_var(context: DataFrame) -> DataFrame:
    """Runs each bowler saved in a season against the mean of the same situations in that season.

    All runs of a ball count, extras included.  Balls with unknown runs save
    nothing and stay out of the means.  Deliveries are summed to one row for
    each bowler and situation, stored once; the means come from these rows,
    and savings are added up as exact decimals.
    """
    cells = keep(
        context.dropna(subset=["match_phase", "wicket_bucket", "inning"]).groupBy("bowler", *SITUATION).agg(
            F.count(F.lit(1)).alias("balls"), F.count("total_runs").alias("known"), F.sum("total_runs").alias("runs")
        ),
        "bowling-situations",
    )
    means = cells.groupBy(*[F.col(c).alias(f"of_{c}") for c in SITUATION]).agg(F.sum("known").alias("all_known"), F.sum("runs").alias("all_runs"))
    same = [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in SITUATION]
    whole = "decimal(20,0)"
    expected = (F.col("known") * F.col("all_runs")).cast(whole) / F.col("all_known").cast(whole)
    # The means have one row for each season, phase, wicket bucket and innings number, however many deliveries.
    return cells.join(F.broadcast(means), same).groupBy("bowler", "season").agg(
        F.sum("balls").alias("balls"), F.sum("runs").alias("runs_conceded"),
        F.coalesce(decimal_round(F.sum(expected - F.col("runs").cast(whole)), 1), F.lit(0.0)).alias("runs_saved"),
    )


def fielding_record(context: DataFrame) -> DataFrame:
    """Catches, stumpings and run outs of every player and season; the bowler takes a catch off their own bowling."""
    kind = F.col("dismissal_kind")
    player = F.when(kind == "caught and bowled", F.col("bowler")).otherwise(F.col("fielder"))
    fielded = context.filter(kind.isin("caught", "caught and bowled", "stumped", "run out")).select(player.alias("player"), "season", "dismissal_kind")
    return fielded.filter("player IS NOT NULL").groupBy("player", "season").agg(
        count_if(kind.isin("caught", "caught and bowled")).alias("catches"),
        count_if(kind == "stumped").alias("stumpings"),
        count_if(kind == "run out").alias("run_outs"),
        F.count(F.lit(1)).alias("dismissals"),
    )


def player_directory(deliveries: DataFrame, matches: DataFrame, register: DataFrame) -> DataFrame:
    """One row per player named in the deliveries, with their register entry and the seasons they played in.

    Names that differ only in spaces at either end are one player.  A hand or
    style is null where the entries of a name leave it open or disagree.
    ``matches`` has one row per match_id.
    """
    roles = ["batter", "non_striker", "bowler", "player_dismissed", "fielder"]
    named = deliveries.select("match_id", F.explode(F.array_distinct(F.array(*roles))).alias("spelling")).distinct()
    named = named.withColumn("player", F.trim("spelling")).filter("player != ''")
    played = named.join(matches.select("match_id", "season"), "match_id", "left").groupBy("player").agg(
        F.count_distinct("spelling").alias("spellings"), F.count_distinct("match_id").alias("matches"),
        F.min("season").cast("long").alias("first_season"), F.max("season").cast("long").alias("last_season"),
    )

    def agreed(column: str):
        known = F.when(F.col(column) != "NA", F.col(column))
        return F.when(F.min(known) == F.max(known), F.min(known)).alias(column)

    entries = register.distinct().groupBy(F.trim("name").alias("player")).agg(
        F.count(F.lit(1)).alias("register_entries"), F.min("player_id").alias("player_id"), agreed("batting_hand"), agreed("bowling_style")
    )
    return played.join(entries, "player", "left").select(
        "player", "spellings", F.coalesce("register_entries", F.lit(0)).alias("register_entries"),
        F.when(F.col("register_entries") == 1, F.col("player_id")).alias("player_id"),
        "batting_hand", "bowling_style", "matches", "first_season", "last_season",
    )
