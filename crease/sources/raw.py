"""Readers for the raw Parquet tables under a data folder."""

from pyspark.sql import DataFrame, SparkSession

from crease.sources.schemas import RAW_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema (no inference)."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_matches_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "matches_raw")


def read_deliveries_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "deliveries_raw")


def read_delivery_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "delivery_feed")


def read_players(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "players")
