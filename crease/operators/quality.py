"""Data-quality checks on raw and staged tables.

Each check returns the rows that break its rule; an empty result passes.
``run_data_tests`` folds the six declared tests into one small report.
Only aggregated counts ever leave the executors.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.functions.cricket import PHASE_NAMES, count_if

EXTRAS_TYPES = ["", "wides", "noballs", "legbyes", "byes", "penalty"]

RAW_DELIVERY_COLUMNS = [
    "match_id", "inning", "over", "ball", "batting_team", "bowling_team", "batter",
    "bowler", "non_striker", "batsman_runs", "extra_runs", "total_runs",
    "extras_type", "is_wicket", "player_dismissed", "dismissal_kind", "fielder",
]


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Every non-null value of ``column`` held by two or more rows, with its row count."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )


def check_not_null(matches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Null counts of the staged key columns, one row per (table, column)."""
    m = matches.agg(
        count_if(F.col("match_id").isNull()).alias("match_id"),
        count_if(F.col("season").isNull()).alias("season"),
    ).select(F.explode(F.array(
        F.struct(F.lit("stg_matches").alias("table_name"), F.lit("match_id").alias("column_name"),
                 F.col("match_id").alias("null_rows")),
        F.struct(F.lit("stg_matches").alias("table_name"), F.lit("season").alias("column_name"),
                 F.col("season").alias("null_rows")),
    )).alias("r"))
    d = deliveries.agg(
        count_if(F.col("delivery_id").isNull()).alias("delivery_id"),
        count_if(F.col("match_id").isNull()).alias("match_id"),
    ).select(F.explode(F.array(
        F.struct(F.lit("stg_deliveries").alias("table_name"), F.lit("delivery_id").alias("column_name"),
                 F.col("delivery_id").alias("null_rows")),
        F.struct(F.lit("stg_deliveries").alias("table_name"), F.lit("match_id").alias("column_name"),
                 F.col("match_id").alias("null_rows")),
    )).alias("r"))
    return m.unionByName(d).select("r.table_name", "r.column_name", "r.null_rows")


def check_accepted_values(df: DataFrame, column: str, accepted) -> DataFrame:
    """Each non-null value outside ``accepted``, with its row count (null passes)."""
    c = F.col(column)
    return (
        df.filter(c.isNotNull() & ~c.isin(*accepted))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def check_accepted_phase(deliveries: DataFrame) -> DataFrame:
    return check_accepted_values(deliveries, "match_phase", PHASE_NAMES)


def check_orphan_deliveries(deliveries_raw: DataFrame, matches_raw: DataFrame) -> DataFrame:
    """Delivery match_ids (null included) with no match row, with their row and innings counts."""
    ids = matches_raw.filter(F.col("id").isNotNull()).select(F.col("id").alias("match_id")).distinct()
    orphans = deliveries_raw.join(ids, on="match_id", how="left_anti")
    return orphans.groupBy("match_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct("inning").alias("innings"),
    )


def check_target_consistency(matches: DataFrame, deliveries_raw: DataFrame) -> DataFrame:
    """Chase targets that differ from first-innings runs + 1 (no rain-rule method)."""
    targets = (
        matches.filter(F.col("match_id").isNotNull() & F.col("target_runs").isNotNull() & F.col("method").isNull())
        .select("match_id", "target_runs")
        .distinct()
    )
    first = (
        deliveries_raw.filter(F.col("inning") == 1)
        .groupBy("match_id")
        .agg(F.sum("total_runs").alias("first_innings_runs"))
    )
    joined = targets.join(first, on="match_id", how="inner")
    return joined.filter(
        ~F.coalesce(F.col("target_runs") == F.col("first_innings_runs") + 1, F.lit(False))
    ).select("match_id", "target_runs", "first_innings_runs")


def run_data_tests(matches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """The six declared tests on the staged tables with their failure counts."""
    dup_ids = check_unique(matches, "match_id").agg(F.count(F.lit(1)).alias("n"))
    m = matches.agg(
        count_if(F.col("match_id").isNull()).alias("mid"),
        count_if(F.col("season").isNull()).alias("season"),
    )
    d = deliveries.agg(
        count_if(F.col("delivery_id").isNull()).alias("did"),
        count_if(F.col("match_id").isNull()).alias("mid"),
    )
    bad_phase = check_accepted_phase(deliveries).agg(F.count(F.lit(1)).alias("n"))

    def rows(df, pairs):
        return df.select(F.explode(F.array(*[
            F.struct(F.lit(name).alias("test"), F.col(col).cast("long").alias("failures"))
            for name, col in pairs
        ])).alias("r")).select("r.test", "r.failures")

    report = (
        rows(dup_ids, [("unique_stg_matches_match_id", "n")])
        .unionByName(rows(m, [("not_null_stg_matches_match_id", "mid"), ("not_null_stg_matches_season", "season")]))
        .unionByName(rows(d, [("not_null_stg_deliveries_delivery_id", "did"), ("not_null_stg_deliveries_match_id", "mid")]))
        .unionByName(rows(bad_phase, [("accepted_values_stg_deliveries_match_phase", "n")]))
    )
    return report.select("test", "failures", (F.col("failures") == 0).alias("passed"))


STORED_TESTS = [
    ("stg_matches", "match_id", "unique"),
    ("stg_matches", "match_id", "not_null"),
    ("stg_matches", "season", "not_null"),
    ("stg_deliveries", "delivery_id", "unique"),
    ("stg_deliveries", "delivery_id", "not_null"),
    ("stg_deliveries", "match_id", "not_null"),
    ("stg_deliveries", "match_id", "relationships"),
    ("stg_deliveries", "match_phase", "accepted_values"),
    ("int_match_context", "delivery_id", "unique"),
    ("mart_death_bowling", "bowler", "unique"),
    ("mart_pressure_batting", "batter", "unique"),
    ("mart_venue_bias", "venue", "unique"),
    ("mart_partnerships", "player_a,player_b", "unique"),
    ("mart_var", "batter,season", "unique"),
]


def test_stored_tables(read) -> DataFrame:
    """The failures of every test in STORED_TESTS; ``read`` gives a table by its name.

    ``unique`` counts distinct keys without nulls that several rows hold,
    ``not_null`` rows, ``accepted_values`` distinct values outside the three
    phases, and ``relationships`` rows whose match_id no match row has.  A
    test scans only the columns it needs.
    """
    def failures(table: str, column: str, test: str) -> DataFrame:
        df, keys = read(table), column.split(",")
        if test == "unique":
            return df.dropna(subset=keys).groupBy(*keys).count().filter("count > 1")
        if test == "not_null":
            return df.filter(F.col(column).isNull())
        if test == "accepted_values":
            return check_accepted_values(df, column, PHASE_NAMES)
        return df.filter(F.col(column).isNotNull()).join(read("stg_matches").select(column).distinct(), column, "left_anti")

    reports = [
        failures(*test).agg(F.count(F.lit(1)).alias("failures")).select(
            *[F.lit(value).alias(name) for value, name in zip(test, ("table_name", "column_name", "test"))], "failures"
        ) for test in STORED_TESTS
    ]
    return reduce(DataFrame.unionByName, reports).withColumn("passed", F.col("failures") == 0)


def _broken_rules(deliveries_raw: DataFrame) -> DataFrame:
    """Raw deliveries with an array of the names of the rules each row breaks."""
    c = F.col
    rules = [
        ("null_key", c("match_id").isNull() | c("inning").isNull() | c("over").isNull() | c("ball").isNull()),
        ("over_range", c("over").isNotNull() & ~c("over").between(0, 19)),
        ("inning_range", c("inning").isNotNull() & ~c("inning").between(1, 4)),
        ("runs_sum", F.coalesce(c("total_runs") != c("batsman_runs") + c("extra_runs"), F.lit(True))),
        ("wicket_flag", c("is_wicket").isNull() | ~c("is_wicket").isin(0, 1)),
        ("extras_type", c("extras_type").isNull() | ~c("extras_type").isin(*EXTRAS_TYPES)),
    ]
    broken = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]), lambda x: x.isNotNull())
    return deliveries_raw.select(*RAW_DELIVERY_COLUMNS, broken.alias("_broken"))


def delivery_rule_violations(deliveries_raw: DataFrame) -> DataFrame:
    """One row per (raw delivery, broken rule): the quarantine side of the gate."""
    return _broken_rules(deliveries_raw).select(*RAW_DELIVERY_COLUMNS, F.explode("_broken").alias("rule"))


def delivery_gate(deliveries_raw: DataFrame):
    """Split raw deliveries into (rows breaking no rule, violations), one scan each."""
    checked = _broken_rules(deliveries_raw)
    clean = checked.filter(F.size("_broken") == 0).select(*RAW_DELIVERY_COLUMNS)
    violations = checked.select(*RAW_DELIVERY_COLUMNS, F.explode("_broken").alias("rule"))
    return clean, violations
