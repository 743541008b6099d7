"""The project's Parquet tables, read by name from a folder.

Reads are lazy; Catalyst prunes the columns and pushes the filters each query
needs down to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("locations", "feeds", "fetches", "weather_rows", "air_rows")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def weather_rows(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "weather_rows")


def air_rows(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "air_rows")


def fetches(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "fetches")


def locations(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "locations")


def feeds(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feeds")
