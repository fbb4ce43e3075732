"""Reading the named tables of a folder (``<folder>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventmap.sources import topics


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def export_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw export lines: file_name, line_no, line."""
    return table(spark, folder, "export_lines").select("file_name", "line_no", "line")


def stored_features(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "stored_features")


def topic_records(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A topic dump (Kafka record columns) stored as a table."""
    return topics.read_topic(spark, folder, f"{name}.parquet")
