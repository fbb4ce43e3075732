"""Jobs over the feature topic: messages keyed by fid with JSON features.

A message value is a JSON object of the 27 attributes (``dtg`` as zone-free
date-time text, ``geom`` as ``{"x":…, "y":…}``) or NULL for a deletion.
Checks, in order: ``bad_json`` (not one JSON object), ``bad_date`` (dtg
absent, NULL or not ``yyyy-MM-ddTHH:mm:ss``), ``bad_point`` (geom present
but x or y missing, not finite, or out of range).  A NULL geom is allowed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventmap.functions.codecs import feature_json, parse_feature_json
from eventmap.functions.geometry import buffer_ring, strictly_inside, z2_cell
from eventmap.schema import ATTRIBUTE_NAMES, DEFAULT_BOX
from eventmap.sources import topics
from eventmap.streaming.runner import await_all, run_available, start_available


def classify_messages(records: DataFrame) -> DataFrame:
    """Records with fid, value text, deletion flag, reason and parsed attributes."""
    text = F.col("value").cast("string")
    parsed = parse_feature_json(text)
    reason = (F.when(F.col("is_delete"), F.lit(None))
              .when(~F.col("_p.is_object"), F.lit("bad_json"))
              .when(~F.col("_p.dtg_ok"), F.lit("bad_date"))
              .when(~F.col("_p.geom_ok"), F.lit("bad_point")))
    return (records.select("partition", "offset", "timestamp",
                           F.col("key").cast("string").alias("fid"),
                           text.alias("value_text"),
                           F.col("value").isNull().alias("is_delete"), parsed.alias("_p"))
            .withColumn("reason", reason))


def valid_features(records: DataFrame) -> DataFrame:
    """Valid non-deletion messages: fid, partition, offset, timestamp, value_text
    and the 27 typed attributes."""
    c = classify_messages(records).where(~F.col("is_delete") & F.col("reason").isNull())
    return c.select("fid", "partition", "offset", "timestamp", "value_text",
                    *[F.col(f"_p.attrs.{n}").alias(n) for n in ATTRIBUTE_NAMES])


def quarantine_rows(records: DataFrame) -> DataFrame:
    """Invalid non-deletion messages: partition, offset, fid, reason, value."""
    return (classify_messages(records).where(F.col("reason").isNotNull())
            .select("partition", "offset", "fid", "reason", F.col("value_text").alias("value")))


def in_box_rows(records: DataFrame, box=DEFAULT_BOX) -> DataFrame:
    v = valid_features(records).where(F.col("geom").isNotNull())
    return (v.where(strictly_inside(F.col("geom.x"), F.col("geom.y"), box))
            .select("fid", "partition", "offset", "dtg", "geom"))


def buffered_rows(records: DataFrame, metres: float = 100.0) -> DataFrame:
    v = valid_features(records).where(F.col("geom").isNotNull())
    return v.select("fid", "partition", "offset", buffer_ring("geom", metres).alias("ring"))


def archive_rows(records: DataFrame, bits: int = 4) -> DataFrame:
    v = valid_features(records).where(F.col("geom").isNotNull())
    return v.select("fid", *ATTRIBUTE_NAMES, "partition", "offset",
                    F.to_date("dtg").alias("day"), z2_cell("geom", bits).alias("z2"))


def run_to_folder(spark: SparkSession, source: str, sink: str, checkpoint: str, job,
                  source_entry: str | None = None, max_files_per_trigger: int | None = None,
                  partition_by: list[str] | None = None) -> DataFrame:
    """Run ``job`` (records -> rows) as a stream into an exactly-once file sink
    and return the folder read back."""
    stream = topics.read_topic_stream(spark, source, source_entry, max_files_per_trigger)
    out = job(stream)
    run_available(out, checkpoint, sink_path=sink, partition_by=partition_by)
    return spark.read.schema(out.schema).parquet(sink)


# ------------------------------------------------------------ current state

_STATE_FIELDS = ["offset", "timestamp", "is_delete"] + ATTRIBUTE_NAMES


def _state_input(records: DataFrame) -> DataFrame:
    """Messages that decide state: deletions and valid features."""
    c = classify_messages(records).where(F.col("is_delete") | F.col("reason").isNull())
    return c.select("fid", "offset", "timestamp", "is_delete",
                    *[F.col(f"_p.attrs.{n}").alias(n) for n in ATTRIBUTE_NAMES])


def latest_per_fid(msgs: DataFrame) -> DataFrame:
    """The message with the greatest offset of each fid (partial aggregation)."""
    return (msgs.groupBy("fid")
            .agg(F.max_by(F.struct(*_STATE_FIELDS), F.col("offset")).alias("s"))
            .select("fid", *[F.col(f"s.{c}").alias(c) for c in _STATE_FIELDS]))


def live_rows(latest: DataFrame) -> DataFrame:
    return (latest.where(~F.col("is_delete"))
            .select("fid", *ATTRIBUTE_NAMES, F.col("timestamp").alias("updated_at"), "offset"))


def current_state(records: DataFrame) -> DataFrame:
    """Batch form: live features after the whole topic."""
    return live_rows(latest_per_fid(_state_input(records)))


def run_current_state(spark: SparkSession, source: str, changes: str, checkpoint: str,
                      source_entry: str | None = None,
                      max_files_per_trigger: int | None = None,
                      quarantine: str | None = None) -> DataFrame:
    """Streaming form: upsert by fid, delete on a NULL value.

    The streaming aggregate keeps the latest message per fid in the state
    store; every micro-batch publishes the fids it changed to ``changes``
    (one folder per batch id, replaced on retry).  The live table is the
    latest change of each fid that is not a deletion.
    """
    stream = topics.read_topic_stream(spark, source, source_entry, max_files_per_trigger)
    agg = latest_per_fid(_state_input(stream))

    def sink(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("overwrite").parquet(f"{changes}/seq={batch_id:07d}"))

    queries = [start_available(agg, checkpoint, output_mode="update", foreach_batch=sink)]
    if quarantine:
        # Invalid messages go to a side folder from a companion query over
        # the same source, running at the same time.
        side = quarantine_rows(topics.read_topic_stream(spark, source, source_entry,
                                                        max_files_per_trigger))
        queries.append(start_available(side, f"{checkpoint}-quarantine", sink_path=quarantine))
    await_all(*queries)
    # Fold the changes by offset (not by batch), so the result never depends
    # on the order in which micro-batches delivered a fid's messages.
    log = spark.read.schema(agg.schema).parquet(changes)
    return live_rows(latest_per_fid(log.select("fid", *_STATE_FIELDS)))


def track_distance(records: DataFrame, bucket_offsets: int = 1 << 16) -> DataFrame:
    """Great-circle length of each fid's track of reported points.

    Redeliveries (a value equal to an earlier one of the same fid) are
    dropped; deletions do not break a track.  So that one very busy fid is
    not walked by a single task, its messages are cut into offset buckets:
    consecutive points are paired with ``lag`` inside each (fid, bucket), and
    the last point of a bucket is paired with the first of the next in a
    second window over the per-bucket rows only.
    """
    from eventmap.functions.geometry import haversine_m

    def dist(a, b):
        return haversine_m(a.getField("x"), a.getField("y"), b.getField("x"), b.getField("y"))

    v = valid_features(records).where(F.col("geom").isNotNull())
    first = (v.groupBy("fid", "value_text")
             .agg(F.min_by(F.struct("offset", "geom"), F.col("offset")).alias("m"))
             .select("fid", F.col("m.offset").alias("offset"), F.col("m.geom").alias("geom"))
             .withColumn("bucket", F.floor(F.col("offset") / F.lit(bucket_offsets))))
    w = Window.partitionBy("fid", "bucket").orderBy("offset")
    prev = F.lag("geom").over(w)
    steps = first.withColumn("step", F.when(prev.isNotNull(), dist(prev, F.col("geom"))))
    buckets = steps.groupBy("fid", "bucket").agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("step"), F.lit(0.0)).alias("inner"),
        F.min_by("geom", F.col("offset")).alias("head"), F.max_by("geom", F.col("offset")).alias("tail"))
    wb = Window.partitionBy("fid").orderBy("bucket")
    prev_tail = F.lag("tail").over(wb)
    joined = buckets.withColumn("link", F.when(prev_tail.isNotNull(), dist(prev_tail, F.col("head"))))
    return joined.groupBy("fid").agg(
        F.sum("n").alias("positions"),
        (F.sum("inner") + F.coalesce(F.sum("link"), F.lit(0.0))).alias("distance_m"))


def feature_messages_of(features: DataFrame) -> DataFrame:
    """Features as topic messages: key fid, value JSON of the 27 attributes."""
    return features.select(F.col("fid").cast("binary").alias("key"),
                           feature_json().cast("binary").alias("value"))


def typed_features(records: DataFrame) -> DataFrame:
    """Feature messages parsed back: fid and the 27 typed attributes."""
    c = classify_messages(records).where(~F.col("is_delete"))
    return c.select("fid", *[F.col(f"_p.attrs.{n}").alias(n) for n in ATTRIBUTE_NAMES])
