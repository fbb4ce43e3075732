"""Message topics with the Kafka record layout, kept as Parquet folders.

A record has ``key binary, value binary, topic string, partition int,
offset bigint, timestamp timestamp, timestampType int`` - the columns that
Spark's Kafka source returns - so every job here runs unchanged on
``spark.readStream.format("kafka")`` with ``startingOffsets=earliest`` in a
deployment with a broker.  Without one, a topic is a folder: each publish
writes one sub-folder ``seq=<n>`` (overwritten on retry, so a re-run batch
never duplicates messages) and readers take every file, as a batch or as a
file stream with ``maxFilesPerTrigger``.

Offsets number the records of a topic without gaps, in publish order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventmap.session import glob_names, new_run_dir, path_exists

TOPIC_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])
RECORD_COLUMNS = [f.name for f in TOPIC_SCHEMA.fields]
_READ_SCHEMA = T.StructType(TOPIC_SCHEMA.fields + [T.StructField("seq", T.LongType())])


def _entries(path: str, entry: str | None) -> str:
    """The topic in ``path``, or the one that is its file or folder named ``entry``.

    Written as a glob, since a stream takes a single file only as a match of one.
    """
    return f"{path.rstrip('/')}/{{{entry}}}" if entry else path


def read_topic(spark: SparkSession, path: str, entry: str | None = None) -> DataFrame:
    """All records of a topic folder (a batch read from the earliest offset).

    ``entry`` names one topic, a file or a folder of files, in a folder that holds
    other data too.
    """
    return spark.read.schema(_READ_SCHEMA).parquet(_entries(path, entry)).select(*RECORD_COLUMNS)


def read_topic_stream(spark: SparkSession, path: str, entry: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """The topic as a stream from its earliest record; ``entry`` as in :func:`read_topic`."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.schema(_READ_SCHEMA).parquet(_entries(path, entry)).select(*RECORD_COLUMNS)


def partition_for(key: Column, partitions: int) -> Column:
    """Keyed records go to hash(key) mod n (one key, one partition); keyless
    records spread by the writing task."""
    return F.when(key.isNotNull(), F.pmod(F.xxhash64(key), F.lit(partitions))).otherwise(
        F.pmod(F.spark_partition_id(), F.lit(partitions))).cast("int")


def _next_offset(spark: SparkSession, path: str, seq: int) -> int:
    """The offset after those of earlier publishes, read from the last one that has any."""
    earlier = [name for name in glob_names(spark, f"{path.rstrip('/')}/seq=*") if int(name[4:]) < seq]
    for name in reversed(earlier):
        last = spark.read.schema(TOPIC_SCHEMA).parquet(f"{path.rstrip('/')}/{name}").agg(F.max("offset")).first()[0]
        if last is not None:
            return last + 1
    return 0


def next_publish(spark: SparkSession, path: str) -> int:
    """The number of the publish after all earlier ones."""
    return max((int(name[4:]) + 1 for name in glob_names(spark, f"{path.rstrip('/')}/seq=*")), default=0)


def _numbered(rows: DataFrame) -> DataFrame:
    """Adds ``_number``, the place of each staged row among all, from 0.

    The counts are one row for each writing task, so they go to all tasks and no message is shuffled.
    """
    before = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = rows.groupBy("_task").agg(F.count("*").alias("_n")).select(
        "_task", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    return rows.join(F.broadcast(tasks), "_task").withColumn(
        "_number", F.col("_id").bitwiseAND(F.lit((1 << 33) - 1)) + F.col("_before"))


def publish(df: DataFrame, path: str, seq: int, topic: str, partitions: int = 8) -> None:
    """Append ``df`` (columns ``key`` and ``value``, binary) as publish ``seq``.

    Re-publishing the same ``seq`` replaces it, which makes a retried
    micro-batch idempotent.
    """
    spark = df.sparkSession
    staged = new_run_dir(spark, "publish")
    # Written first, so that counts and records come from one evaluation.  The id
    # holds the writing task above its 33 low bits and the row in that task below.
    (df.select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
               partition_for(F.col("key"), partitions).alias("partition"),
               F.monotonically_increasing_id().alias("_id"))
     .withColumn("_task", F.shiftright("_id", 33)).write.option("compression", "zstd").parquet(staged))
    rows = spark.read.parquet(staged)
    base = _next_offset(spark, path, seq)
    records = _numbered(rows).select(
        "key", "value", F.lit(topic).alias("topic"), "partition",
        (F.col("_number") + base).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"))
    records.write.mode("overwrite").parquet(f"{path.rstrip('/')}/seq={seq:07d}")


def folder_publisher(path: str, topic: str) -> Callable[[DataFrame, int], None]:
    """Publishes the micro-batches of a stream to a topic folder.

    A stream that starts over with a new checkpoint needs a new topic: its first
    batch raises an error if the topic holds later ones.
    """
    def run(batch: DataFrame, number: int) -> None:
        if number == 0 and path_exists(batch.sparkSession, f"{path.rstrip('/')}/seq={1:07d}"):
            raise ValueError(f"{path} holds the batches of another run; use a new topic with a new checkpoint")
        publish(batch, path, number, topic)
    return run


def kafka_publisher(bootstrap_servers: str, topic: str) -> Callable[[DataFrame, int], None]:
    """Publishes the micro-batches of a stream to Kafka; a batch that is run
    again is sent again."""
    return lambda batch, number: publish_kafka(batch, bootstrap_servers, topic)


def text_messages(df: DataFrame, col: str) -> DataFrame:
    """One keyless message per line of a text column (split at line feeds)."""
    lines = df.select(F.explode(F.split(F.col(col), "\n", -1)).alias("line"))
    return lines.select(F.lit(None).cast("binary").alias("key"),
                        F.col("line").cast("binary").alias("value"))


def utf8_records(records: DataFrame) -> DataFrame:
    """Key and value decoded as UTF-8 text, with partition, offset and timestamp."""
    return records.select(F.col("key").cast("string").alias("key"),
                          F.col("value").cast("string").alias("value"),
                          "partition", "offset", "timestamp")


def read_kafka(spark: SparkSession, bootstrap_servers: str, topic: str, stream: bool = True,
               **options: str) -> DataFrame:
    """A Kafka topic from its earliest offsets, with the same record columns.

    Needs Spark's Kafka connector on the classpath (not bundled here).
    """
    reader = spark.readStream if stream else spark.read
    reader = (reader.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic).option("startingOffsets", "earliest"))
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load().select(*RECORD_COLUMNS)


def publish_kafka(df: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Write ``key`` and ``value`` columns to a Kafka topic (connector needed)."""
    (df.select(F.col("key").cast("binary"), F.col("value").cast("binary"))
       .write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
       .option("topic", topic).save())
