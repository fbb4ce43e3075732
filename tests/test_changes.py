from pathlib import Path

from pyspark.sql import functions as F

from eventmap.plans.ingest import ingest_days, publish_store_changes
from eventmap.schema import ATTRIBUTE_SCHEMA
from eventmap.sources import topics
from eventmap.streaming.changes import change_messages, typed_changes
from eventmap.streaming.features import current_state
from tests.test_convert import _line


def test_only_fids_of_one_side_are_published(spark, scratch):
    values = {f.name: F.lit(None).cast(f.dataType) for f in ATTRIBUTE_SCHEMA} | {
        "dtg": F.lit("2024-01-01").cast("timestamp_ntz"), "numMentions": F.col("id").cast("int")}
    features = spark.range(6).select(F.concat(F.lit("f"), "id").alias("fid"), *[v.alias(n) for n, v in values.items()])
    before, after = features.where("numMentions < 4"), features.where("numMentions > 1")
    topics.publish(change_messages(before.union(before), after.union(after)), f"{scratch}/topic", 0, "features")
    got = {r.fid: (r.deleted, r.numMentions) for r in typed_changes(topics.read_topic(spark, f"{scratch}/topic")).collect()}
    assert got == {"f0": (True, None), "f1": (True, None), "f4": (False, 4), "f5": (False, 5)}


def test_readers_of_the_topic_follow_the_store(spark, scratch):
    files = Path(scratch, "exports")
    files.mkdir()

    def export(*lines):
        (files / "20240101.export.csv").write_text("\n".join(lines) + "\n")

    old, kept, new = (_line({1: str(n)}) for n in (1, 2, 3))
    args = (spark, str(files), f"{scratch}/store")
    export(old, kept, kept)
    ingest_days(*args, "2024-01-01", "2024-01-01", replace=True)

    def publish():
        return publish_store_changes(*args, f"{scratch}/topic", f"{scratch}/published", "2024-01-01", "2024-01-01")

    export(kept, new, new)
    assert sorted((r.deleted, r.globalEventId) for r in publish().collect()) == [(False, "3"), (True, None)]
    assert publish().count() == 2  # the same files again publish nothing more
    export(old, kept)
    assert publish().count() == 4
    live = current_state(topics.read_topic(spark, f"{scratch}/topic"))
    assert [r.globalEventId for r in live.collect()] == ["1"]


def test_messages_are_numbered_where_they_lie(spark, scratch):
    """Whatever size Spark expects the counts to have."""
    ids = F.monotonically_increasing_id()
    spark.range(0, 1000, 1, 7).select(F.col("id").alias("value"), ids.alias("_id"), F.shiftright(ids, 33).alias("_task")
                                      ).write.parquet(f"{scratch}/rows")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        numbered = topics._numbered(spark.read.parquet(f"{scratch}/rows"))
        assert "SortMergeJoin" not in numbered._jdf.queryExecution().executedPlan().toString()
        assert sorted((r.value, r._number) for r in numbered.collect()) == [(n, n) for n in range(1000)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
