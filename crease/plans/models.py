"""The model graph: raw tables -> staging -> context -> marts.

Each function takes DataFrames and returns a lazy DataFrame, so callers can
compose them, persist the shared context, or write each result.
"""

from pyspark.sql import DataFrame

from crease.plans import marts
from crease.plans.context import build_context
from crease.plans.staging import stage_deliveries, stage_matches


class ModelGraph:
    """Lazily built models over one pair of raw tables.

    ``context`` is built once per graph; ``share_context`` lets a caller
    replace it with a stored copy so the five marts read it instead of
    recomputing the innings window.
    """

    def __init__(self, matches_raw: DataFrame, deliveries_raw: DataFrame,
                 innings_balls: int = 120, pressure_rate: int = 10, innings_order=None):
        self.matches_raw = matches_raw
        self.deliveries_raw = deliveries_raw
        self.innings_balls = innings_balls
        self.pressure_rate = pressure_rate
        self.innings_order = innings_order
        self._matches = None
        self._deliveries = None
        self._context = None

    @classmethod
    def from_staged(cls, stg_matches: DataFrame, stg_deliveries: DataFrame, **params) -> "ModelGraph":
        """A graph whose staging tables are already built (for example, stored)."""
        g = cls(None, None, **params)
        g._matches = stg_matches
        g._deliveries = stg_deliveries
        return g

    @property
    def stg_matches(self) -> DataFrame:
        if self._matches is None:
            self._matches = stage_matches(self.matches_raw)
        return self._matches

    @property
    def stg_deliveries(self) -> DataFrame:
        if self._deliveries is None:
            self._deliveries = stage_deliveries(self.deliveries_raw)
        return self._deliveries

    @property
    def context(self) -> DataFrame:
        if self._context is None:
            self._context = build_context(
                self.stg_deliveries, self.stg_matches, self.innings_balls, self.pressure_rate,
                self.innings_order,
            )
        return self._context

    def share_context(self, stored: DataFrame) -> None:
        self._context = stored

    def register_views(self, prefix: str = "") -> None:
        """Expose the staging and context tables to SQL as temporary views."""
        self.stg_matches.createOrReplaceTempView(f"{prefix}stg_matches")
        self.stg_deliveries.createOrReplaceTempView(f"{prefix}stg_deliveries")
        self.context.createOrReplaceTempView(f"{prefix}int_match_context")

    def death_bowling(self, min_balls: int = 300) -> DataFrame:
        return marts.death_bowling(self.context, min_balls)

    def pressure_batting(self, min_balls: int = 200) -> DataFrame:
        return marts.pressure_batting(self.context, min_balls)

    def venue_bias(self, min_matches: int = 10) -> DataFrame:
        return marts.venue_bias(self.stg_matches, self.context, min_matches)

    def partnerships(self, min_matches: int = 10) -> DataFrame:
        return marts.partnerships(self.context, min_matches)

    def var(self, min_balls: int = 200) -> DataFrame:
        return marts.value_above_replacement(self.context, min_balls)
