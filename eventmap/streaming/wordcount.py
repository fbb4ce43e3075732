"""Streaming word counts from a text topic to a changelog.

Each job takes the topic as a stream of records (a folder or Kafka, see
:mod:`eventmap.sources.topics`) and a function that publishes one micro-batch.

* :func:`run_word_count` - all-time running count per word (no window, no
  expiry), each changed count published per micro-batch, keyed by word with
  an 8-byte big-endian value.  Spark's state store keeps the counts; use the
  RocksDB provider in deployments with a large vocabulary.
* :func:`run_word_updates` - one update per word occurrence (1, 2, ... k for
  a word seen k times), as a topology with its record cache off emits them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmap.functions.codecs import bytes_to_long, long_to_bytes
from eventmap.operators.words import words
from eventmap.sources import topics
from eventmap.streaming.runner import run_available

# Updates of one word that one task writes out at a time.
PIECE = 100_000
_TOTALS = "word string, total long"


def count_messages(counts: DataFrame, count: str) -> DataFrame:
    """Key and value of the changelog: the word, and its count as 8 bytes."""
    return counts.select(F.col("word").cast("binary").alias("key"), long_to_bytes(F.col(count)).alias("value"))


def run_word_count(records: DataFrame, publish: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Run the running word count over all available input, through ``checkpoint``."""
    counts = words(records).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    run_available(counts, checkpoint, output_mode="update",
                  foreach_batch=lambda batch, number: publish(count_messages(batch, "count"), number))


def decode_changelog(records: DataFrame) -> DataFrame:
    """Changelog records as key, value, word and n."""
    return records.select("key", "value", F.col("key").cast("string").alias("word"),
                          bytes_to_long(F.col("value")).alias("n"))


def latest_counts(spark: SparkSession, changelog_topic: str) -> DataFrame:
    """Fold a count changelog into the current count per word (counts only grow)."""
    log = decode_changelog(topics.read_topic(spark, changelog_topic))
    return log.groupBy("word").agg(F.max("n").alias("count"))


def updates_between(totals: DataFrame) -> DataFrame:
    """(word, n) for every n after ``before`` up to ``total``.

    The range of a frequent word is cut into pieces that are dealt out before
    they are written out, so no task holds all updates of a word.
    """
    pieces = totals.where("total > before").select(
        "word", "total", F.explode(F.sequence(F.col("before") + 1, "total", F.lit(PIECE).cast("long"))).alias("first"))
    # The number is given, since adaptive execution would merge partitions that are small before they expand.
    tasks = int(totals.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return pieces.repartition(tasks, "word", "first").select(
        "word", F.explode(F.sequence("first", F.least("total", F.col("first") + PIECE - 1))).alias("n"))


def run_word_updates(records: DataFrame, publish: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Publish the per-occurrence updates (word, n) of all available input.

    Occurrences are counted per word and added to the totals of the batch
    before.  The totals are kept under ``checkpoint`` by batch number, so a batch
    that is run again starts from the same ones and gives the same updates.
    """
    def run(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        now = words(batch).groupBy("word").agg(F.count(F.lit(1)).alias("more"))
        earlier = (spark.read.schema(_TOTALS).parquet(f"{checkpoint}/totals/{number - 1}") if number
                   else spark.createDataFrame([], _TOTALS))
        before = F.coalesce("total", F.lit(0))
        (earlier.join(now, "word", "full").select("word", before.alias("before"),
                                                  (before + F.coalesce("more", F.lit(0))).alias("total"))
         .write.mode("overwrite").parquet(f"{checkpoint}/totals/{number}"))
        publish(updates_between(spark.read.schema(f"{_TOTALS}, before long").parquet(
            f"{checkpoint}/totals/{number}")), number)

    run_available(records, checkpoint, foreach_batch=run)
