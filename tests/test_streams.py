import json

import pytest
from pyspark.sql import functions as F

from eventmap.sources import topics
from eventmap.streaming import features as FS
from eventmap.streaming import wordcount as WC


def _write_topic(spark, path, batches):
    """Write records as separate files so streams see several micro-batches."""
    for i, rows in enumerate(batches):
        df = spark.createDataFrame(rows, topics.TOPIC_SCHEMA)
        df.coalesce(1).write.parquet(f"{path}/seq={i:07d}")


def _text_records(lines, partition=0, start=0):
    return [(None, l.encode(), "doc-lines", partition, start + i, None, 0) for i, l in enumerate(lines)]


def test_word_updates_are_one_per_occurrence_across_batches(spark, scratch):
    lines = ["two boats left the bay", "the bay froze", "boats wait"]
    _write_topic(spark, f"{scratch}/src", [_text_records(lines[:1]), _text_records(lines[1:], start=1)])
    WC.run_word_updates(topics.read_topic_stream(spark, f"{scratch}/src", max_files_per_trigger=1),
                        lambda batch, n: batch.write.parquet(f"{scratch}/out/seq={n}"), f"{scratch}/ck")
    got = sorted((r.word, r.n) for r in spark.read.parquet(f"{scratch}/out").collect())
    assert got == sorted([("two", 1), ("boats", 1), ("left", 1), ("the", 1), ("bay", 1),
                          ("the", 2), ("bay", 2), ("froze", 1), ("boats", 2), ("wait", 1)])


def test_updates_of_a_frequent_word_are_dealt_out(spark):
    totals = spark.createDataFrame([("the", 5, 1_000_005), ("a", 0, 2), ("b", 3, 3)], "word string, before long, total long")
    updates = WC.updates_between(totals).withColumn("task", F.spark_partition_id())
    got = {r.word: r for r in updates.groupBy("word").agg(
        F.min("n").alias("low"), F.max("n").alias("high"), F.count_distinct("n").alias("rows"),
        F.count_distinct("task").alias("tasks")).collect()}
    assert set(got) == {"the", "a"} and (got["the"].low, got["the"].high, got["the"].rows) == (6, 1_000_005, 1_000_000)
    assert got["the"].tasks > 2


def test_a_new_checkpoint_needs_a_new_topic(spark, scratch):
    _write_topic(spark, f"{scratch}/src", [_text_records(["a b"]), _text_records(["a"], start=9)])
    publish = topics.folder_publisher(f"{scratch}/out", "t")
    stream = topics.read_topic_stream(spark, f"{scratch}/src", max_files_per_trigger=1)
    WC.run_word_count(stream, publish, f"{scratch}/ck")
    with pytest.raises(Exception, match="use a new topic"):
        WC.run_word_count(stream, publish, f"{scratch}/ck2")


def test_word_count_resumes_from_checkpoint(spark, scratch):
    _write_topic(spark, f"{scratch}/src", [_text_records(["a b a"])])
    WC.run_word_count(topics.read_topic_stream(spark, f"{scratch}/src"),
                      topics.folder_publisher(f"{scratch}/out", "t"), f"{scratch}/ck")
    _write_topic(spark, f"{scratch}/src2", [])
    spark.createDataFrame(_text_records(["b c", ""], start=5), topics.TOPIC_SCHEMA) \
        .write.parquet(f"{scratch}/src/seq=0000001")
    WC.run_word_count(topics.read_topic_stream(spark, f"{scratch}/src"),
                      topics.folder_publisher(f"{scratch}/out", "t"), f"{scratch}/ck")
    got = {r.word: r["count"] for r in WC.latest_counts(spark, f"{scratch}/out").collect()}
    assert got == {"a": 2, "b": 2, "c": 1, "": 1}
    log = WC.decode_changelog(topics.read_topic(spark, f"{scratch}/out")).collect()
    assert all(len(r.value) == 8 for r in log)


def _feature(x, y, dtg="2024-01-02T00:00:00", **extra):
    d = {"globalEventId": "1", "dtg": dtg, "geom": None if x is None else {"x": x, "y": y}}
    d.update(extra)
    return json.dumps(d)


def test_current_state_upserts_and_deletes(spark, scratch):
    # Messages made up for the test: fid a moves, b is deleted, c is deleted and sent again,
    # d only has broken messages.
    msgs = [
        [("a", _feature(151.0, -33.0), 0, 1), ("b", _feature(140.0, -20.0), 1, 1),
         ("c", _feature(120.0, -30.0), 2, 1), ("d", '{"dtg": "2024-01-0', 3, 1)],
        [("a", _feature(152.0, -34.0), 0, 2), ("b", None, 1, 2), ("c", None, 2, 2),
         ("a", _feature(999.0, -34.0), 0, 3)],
        [("c", _feature(121.0, -31.0), 2, 3), ("d", _feature(1.0, 1.0, dtg="bad"), 3, 2)],
    ]
    batches = [[(k.encode(), None if v is None else v.encode(), "event-features", p, o, None, 0)
                for k, v, p, o in b] for b in msgs]
    _write_topic(spark, f"{scratch}/src", batches)
    live = FS.run_current_state(spark, f"{scratch}/src", f"{scratch}/changes", f"{scratch}/ck",
                                max_files_per_trigger=1)
    got = {r.fid: (r.geom.x, r.offset) for r in live.collect()}
    assert got == {"a": (152.0, 2), "c": (121.0, 3)}
    batch = FS.current_state(topics.read_topic(spark, f"{scratch}/src"))
    assert {r.fid: (r.geom.x, r.offset) for r in batch.collect()} == got
    q = {(r.fid, r.reason) for r in FS.quarantine_rows(topics.read_topic(spark, f"{scratch}/src")).collect()}
    assert q == {("d", "bad_json"), ("a", "bad_point"), ("d", "bad_date")}


def test_track_distance_splits_busy_tracks_exactly(spark):
    import math
    # Made-up messages: one fid walks east along the equator in 0.01 degree steps,
    # with a redelivered copy that must not count.
    rows, off = [], 0
    for i in range(50):
        rows.append(("walker", _feature(0.01 * i, 0.0), 0, off))
        off += 7
    rows.append(("walker", _feature(0.0, 0.0), 0, off))
    recs = spark.createDataFrame([(k.encode(), v.encode(), "t", p, o, None, 0) for k, v, p, o in rows],
                                 topics.TOPIC_SCHEMA)
    small = FS.track_distance(recs, bucket_offsets=16).first()
    whole = FS.track_distance(recs, bucket_offsets=1 << 40).first()
    step = 2 * 6371008.7714 * math.asin(math.sin(math.radians(0.01) / 2))
    assert small.positions == whole.positions == 50
    assert abs(small.distance_m - 49 * step) < 1e-6 and abs(whole.distance_m - small.distance_m) < 1e-6


def test_stream_ingest_restart_neither_loses_nor_repeats(spark, scratch):
    import os
    from eventmap.streaming.ingest import read_stream_store, run_stream_ingest
    from tests.test_convert import _line

    watch = f"{scratch}/incoming"
    os.makedirs(watch)

    def drop(name, lines):
        with open(f"{watch}/{name}", "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines) + "\n")

    drop("20240101.export.csv", [_line(), _line({1: "2"}), _line({32: "abc"})])
    run_stream_ingest(spark, watch, f"{scratch}/store", "g", f"{scratch}/ck")
    drop("20240102.export.csv", [_line({1: "3", 2: "20240102"}), _line({41: "10.0"})])
    run_stream_ingest(spark, watch, f"{scratch}/store", "g", f"{scratch}/ck")
    run_stream_ingest(spark, watch, f"{scratch}/store", "g", f"{scratch}/ck")
    got = sorted(r.globalEventId for r in read_stream_store(spark, f"{scratch}/store", "g").collect())
    assert got == ["2", "3", "500001"]
    q = spark.read.parquet(f"{scratch}/store/g.quarantine").collect()
    assert [(r.file_name, r.line_no, r.reason) for r in q] == [("20240101.export.csv", 3, "bad_number")]
