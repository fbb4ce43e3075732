"""Batch jobs over the text topic (line records)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventmap.operators import words as W
from eventmap.plans.tables import topic_records

TEXT_TOPIC = "line_records"


def tokenize_lines(spark: SparkSession, folder: str) -> DataFrame:
    return W.token_positions(topic_records(spark, folder, TEXT_TOPIC))


def word_count_batch(spark: SparkSession, folder: str) -> DataFrame:
    return W.word_counts(topic_records(spark, folder, TEXT_TOPIC))


def top_words(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    return W.top_words(topic_records(spark, folder, TEXT_TOPIC), n)


def approx_distinct_words(spark: SparkSession, folder: str) -> DataFrame:
    return W.approx_distinct_words(topic_records(spark, folder, TEXT_TOPIC))


def approx_top_words(spark: SparkSession, folder: str, share: float = 0.005) -> DataFrame:
    return W.frequent_words(topic_records(spark, folder, TEXT_TOPIC), share)
