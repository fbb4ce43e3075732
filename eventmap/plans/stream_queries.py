"""Streaming jobs over the text and feature topics, and topic publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmap.functions.geometry import z2_cell
from eventmap.operators.encounters import encounters
from eventmap.operators.spatial import join_points_boxes
from eventmap.operators.stays import stays
from eventmap.operators.trips import TRIP_SCHEMA, trips
from eventmap.plans.area_queries import valid_areas
from eventmap.plans.tables import export_lines, stored_features, topic_records
from eventmap.session import new_run_dir
from eventmap.sources import topics
from eventmap.sources.versions import read_version, write_version
from eventmap.streaming import features as FS
from eventmap.streaming import geofence, lateness
from eventmap.streaming import wordcount as WC
from eventmap.streaming.runner import run_available

TEXT_TOPIC = "line_records"
FEATURE_TOPIC = "feature_messages"
POSITION_TOPIC = "position_messages"


def _file(name: str) -> str:
    return f"{name}.parquet"


def read_text_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the text topic from the earliest offsets, keys and values as text."""
    run = new_run_dir(spark, "read-text")
    stream = topics.read_topic_stream(spark, folder, _file(TEXT_TOPIC))
    out = topics.utf8_records(stream)
    run_available(out, f"{run}/checkpoint", sink_path=f"{run}/out")
    return spark.read.schema(out.schema).parquet(f"{run}/out")


def stream_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Running word count published to a count topic; final counts read back."""
    run = new_run_dir(spark, "word-count")
    WC.run_word_count(topics.read_topic_stream(spark, folder, _file(TEXT_TOPIC)),
                      topics.folder_publisher(f"{run}/counts-topic", "word-counts"), f"{run}/checkpoint")
    return WC.latest_counts(spark, f"{run}/counts-topic")


def stream_word_count_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Every update of a word's count, one per occurrence, kept in a folder."""
    run = new_run_dir(spark, "word-updates")
    WC.run_word_updates(topics.read_topic_stream(spark, folder, _file(TEXT_TOPIC)),
                        lambda batch, number: batch.write.mode("overwrite").parquet(f"{run}/out/seq={number}"),
                        f"{run}/checkpoint")
    return spark.read.schema("word string, n long, seq long").parquet(f"{run}/out") \
        .select("word", "n")


def word_count_changelog(spark: SparkSession, folder: str, changelog: str | None = None
                         ) -> DataFrame:
    """Per-occurrence updates published to a changelog topic, read back decoded."""
    changelog = changelog or f"{new_run_dir(spark, 'changelog')}/topic"
    publish = topics.folder_publisher(changelog, "word-count-changelog")
    WC.run_word_updates(topics.read_topic_stream(spark, folder, _file(TEXT_TOPIC)),
                        lambda batch, number: publish(WC.count_messages(batch, "n"), number),
                        f"{changelog}.checkpoint")
    return WC.decode_changelog(topics.read_topic(spark, changelog))


def changelog_latest_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Build the changelog from the text topic, then fold it into current counts."""
    changelog = f"{new_run_dir(spark, 'changelog')}/topic"
    word_count_changelog(spark, folder, changelog)
    return WC.latest_counts(spark, changelog)


def publish_export_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every export line as one keyless text message; the topic read back."""
    topic = f"{new_run_dir(spark, 'export-topic')}/topic"
    lines = export_lines(spark, folder)
    topics.publish(lines.select(F.lit(None).cast("binary").alias("key"),
                                F.col("line").cast("binary").alias("value")),
                   topic, 0, "export-lines")
    return topics.read_topic(spark, topic).select(F.col("value").cast("string").alias("value"))


# ------------------------------------------------------------ feature topic

def _feature_stream_job(spark: SparkSession, folder: str, label: str, job,
                        partition_by=None) -> DataFrame:
    run = new_run_dir(spark, label)
    return FS.run_to_folder(spark, folder, f"{run}/out", f"{run}/checkpoint", job,
                            source_entry=_file(FEATURE_TOPIC), partition_by=partition_by)


def feature_message_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Invalid feature messages written to a side folder with their reason."""
    return _feature_stream_job(spark, folder, "feature-quarantine", FS.quarantine_rows)


def feature_stream_box_filter(spark: SparkSession, folder: str) -> DataFrame:
    return _feature_stream_job(spark, folder, "feature-box", FS.in_box_rows)


def feature_stream_buffers(spark: SparkSession, folder: str) -> DataFrame:
    return _feature_stream_job(spark, folder, "feature-buffers", FS.buffered_rows)


def feature_stream_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every located valid message appended to a store partitioned by day and cell."""
    from eventmap.schema import ATTRIBUTE_NAMES
    out = _feature_stream_job(spark, folder, "feature-archive", FS.archive_rows,
                              partition_by=["day", "z2"])
    return out.select("fid", *ATTRIBUTE_NAMES, "partition", "offset",
                      F.col("day").cast("date"), F.col("z2").cast("int"))


def feature_stream_current_state(spark: SparkSession, folder: str) -> DataFrame:
    """Live features after the whole topic, kept by a streaming upsert; invalid
    messages are quarantined by a companion stream."""
    run = new_run_dir(spark, "feature-state")
    return FS.run_current_state(spark, folder, f"{run}/changes", f"{run}/checkpoint",
                                source_entry=_file(FEATURE_TOPIC), quarantine=f"{run}/quarantine")


def live_features_per_area(spark: SparkSession, folder: str) -> DataFrame:
    live = FS.current_state(topic_records(spark, folder, FEATURE_TOPIC))
    areas = valid_areas(spark, folder).select("area_id", "west", "south", "east", "north")
    hits = join_points_boxes(live.select("fid", "geom"), areas)
    agg = hits.groupBy("area_id").agg(F.count_distinct("fid").alias("live_features"))
    return (areas.select("area_id").join(agg, "area_id", "left")
            .select("area_id", F.coalesce("live_features", F.lit(0)).cast("long")
                    .alias("live_features")))


def feature_stream_cell_counts(spark: SparkSession, folder: str, bits: int = 8) -> DataFrame:
    """Live features per cell, from the streaming current state."""
    live = feature_stream_current_state(spark, folder)
    return (live.where(F.col("geom").isNotNull())
            .groupBy(z2_cell("geom", bits).alias("z2"))
            .agg(F.count(F.lit(1)).alias("live_features")))


def feature_track_distance(spark: SparkSession, folder: str) -> DataFrame:
    return FS.track_distance(topic_records(spark, folder, FEATURE_TOPIC))


def feature_stream_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Publish stored features keyed by fid with JSON values; read them back as
    a typed stream."""
    run = new_run_dir(spark, "feature-roundtrip")
    topic = f"{run}/topic"
    topics.publish(FS.feature_messages_of(stored_features(spark, folder)), topic, 0,
                   "event-features")
    stream = topics.read_topic_stream(spark, topic)
    out = FS.typed_features(stream)
    run_available(out, f"{run}/checkpoint", sink_path=f"{run}/out")
    return spark.read.schema(out.schema).parquet(f"{run}/out")


def geofence_crossings(spark: SparkSession, folder: str) -> DataFrame:
    """Each time a live feature entered or left a watch area, from the feature topic as a stream."""
    run = new_run_dir(spark, "crossings")
    areas = valid_areas(spark, folder).select("area_id", "west", "south", "east", "north")
    out = geofence.crossings(topics.read_topic_stream(spark, folder, _file(FEATURE_TOPIC)), areas)
    run_available(out, f"{run}/checkpoint", sink_path=f"{run}/out")
    return spark.read.schema(out.schema).parquet(f"{run}/out")


def feature_stream_late_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Per feature of the feature and position topics, its messages that are out of time order."""
    run = new_run_dir(spark, "late-messages")
    feature, position = (topics.read_topic_stream(spark, folder, _file(t)) for t in (FEATURE_TOPIC, POSITION_TOPIC))
    return lateness.run_late_messages(feature.union(position), f"{run}/changes", f"{run}/checkpoint")


def feature_encounters(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of moving features that came within 1,000 m and ten minutes of each other."""
    return encounters(FS.valid_features(topic_records(spark, folder, POSITION_TOPIC)))


def feature_stays(spark: SparkSession, folder: str) -> DataFrame:
    """Where and when moving features stayed within 1,000 m for half an hour or more."""
    return stays(FS.valid_features(topic_records(spark, folder, POSITION_TOPIC)))


def build_trip_table(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Write the trips of moving features, partitioned by day of departure, and read them back."""
    table = table or new_run_dir(spark, "trips")
    found = trips(FS.valid_features(topic_records(spark, folder, POSITION_TOPIC)))
    write_version(found.withColumn("day", F.to_date("departed_at")), table, "day")
    return read_version(spark, table, TRIP_SCHEMA).select(*found.columns)
