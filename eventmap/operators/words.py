"""Batch word counts over text records."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventmap.functions.text import tokens


def token_positions(records: DataFrame) -> DataFrame:
    """One row per token: partition, offset, position (0-based) and token.

    Keys are ignored and NULL values give no tokens.
    """
    return (records.where(F.col("value").isNotNull())
            .select("partition", "offset",
                    F.posexplode(tokens(F.col("value").cast("string"))).alias("position", "token"))
            .select("partition", "offset", F.col("position").cast("int"), "token"))


def words(records: DataFrame) -> DataFrame:
    """One row per token occurrence: ``word``."""
    return (records.where(F.col("value").isNotNull())
            .select(F.explode(tokens(F.col("value").cast("string"))).alias("word")))


def word_counts(records: DataFrame) -> DataFrame:
    """(word, count) for every distinct token, the empty token included.

    A hash aggregate with map-side partial counts, so a very frequent word
    is pre-summed in every task before the shuffle.
    """
    return words(records).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def top_words(records: DataFrame, n: int = 100) -> DataFrame:
    """The n most frequent non-empty words: rank, word, count.

    Ties are broken by the word in UTF-8 byte order (Spark compares strings
    by their UTF-8 bytes).  The ordering uses a top-n per partition before
    one small merge.
    """
    counts = word_counts(records).where(F.col("word") != F.lit(""))
    top = counts.orderBy(F.col("count").desc(), F.col("word").asc()).limit(n)
    # The window sorts only the n rows left by the limit.
    order = Window.orderBy(F.col("count").desc(), F.col("word").asc())
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "word", "count")


def approx_distinct_words(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct tokens.

    With a relative standard deviation of 1%, a 5% error is a 5-sigma event.
    """
    return words(records).agg(
        F.approx_count_distinct("word", rsd).cast("double").alias("distinct_words"))


def frequent_words(records: DataFrame, share: float = 0.005) -> DataFrame:
    """Words that make up more than ``share`` of all non-empty tokens, with estimated counts.

    Every such word is listed, and none below half that share.  Each task keeps a
    sketch of a fixed number of words, and sketches are merged, so memory and
    shuffle don't grow with the vocabulary.  Counts are off by less than a tenth of
    ``share`` of all tokens, far less than the gap between the two limits.
    """
    # At most 2 / share words reach half the share, so as many of the top hold all that are wanted.
    listed, tracked = math.ceil(2 / share), math.ceil(40 / share)
    found = words(records).where("word <> ''").agg(
        F.count("*").alias("n"), F.expr(f"approx_top_k(word, {listed}, {tracked})").alias("top"))
    return found.select("n", F.inline("top")).where(F.col("count") > F.col("n") * (0.75 * share)).select(
        F.col("item").alias("word"), "count")
