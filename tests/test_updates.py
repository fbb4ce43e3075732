"""Replacing parts of a store, and strict reading of numbers and messages."""

import pytest
from pyspark.sql import functions as F

from eventmap.functions.codecs import feature_json, parse_feature_json
from eventmap.functions.parsing import parse_day, parse_decimal, parse_int
from eventmap.operators.spatial import choose_bits, join_points_boxes
from eventmap.plans.ingest import ingest_days
from eventmap.schema import FEATURE_ATTRIBUTES
from eventmap.sources import topics
from tests.test_convert import _line


def test_a_corrected_file_leaves_no_old_rejects_and_a_new_report(spark, scratch):
    import os

    os.makedirs(f"{scratch}/files")

    def ingest(**days):
        for day, lines in days.items():
            with open(f"{scratch}/files/{day[1:]}.export.csv", "w", encoding="utf-8") as out:
                out.write("\n".join(lines) + "\n")
        return ingest_days(spark, f"{scratch}/files", f"{scratch}/store", "2024-01-01", "2024-01-02", replace=True)

    outside = _line({40: "10.0", 41: "10.0"})
    first = ingest(d20240101=[_line(), _line({32: "abc"})], d20240102=[_line({33: "x"}), outside])
    assert sorted(r.file_name[:8] for r in first.quarantine().collect()) == ["20240101", "20240102"]
    second = ingest(d20240101=[_line(), _line({32: "7"})])
    assert [r.file_name[:8] for r in second.quarantine().collect()] == ["20240102"]
    assert sorted((str(r.file_day), r.outcome, r.lines) for r in second.report().collect()) == [
        ("2024-01-01", "stored", 2), ("2024-01-02", "bad_number", 1), ("2024-01-02", "outside_box", 1)]


def test_numbers_with_control_characters_are_refused(spark):
    rows = spark.createDataFrame([(t,) for t in ("7\r", "7\x0b", "\t7", "7\n", "+7")], "t string")
    assert [r[0] for r in rows.select(parse_int(F.col("t"))).collect()] == [None] * 4 + [7]
    assert [r[0] for r in rows.select(parse_decimal(F.col("t"))).collect()] == [None] * 4 + [7.0]
    day = spark.createDataFrame([("20240101\n",)], "t string")
    assert day.select(parse_day(F.col("t"))).first()[0] is None


@pytest.mark.parametrize("text,good", [
    ('{"dtg": null}', True), ('\n\t{"a": 1} ', True), ('{"a": 1} xyz', False), ('{"a": 1}{"a": 2}', False),
    ("{'a': 1}", False), ("[1]", False), ('"a"', False), ("", False), (None, False), ("null", False)])
def test_a_message_is_one_json_object(spark, text, good):
    row = spark.createDataFrame([(text,)], "t string").select(parse_feature_json(F.col("t")).alias("p")).first()
    assert row.p.is_object is good


def test_coordinates_in_quotes_are_not_numbers(spark):
    texts = ['{"geom": {"x": 1.5, "y": 2}}', '{"geom": {"x": "1.0", "y": 2}}', '{"geom": {"x": "1d", "y": 2}}',
             '{"geom": null}', '{"geom": {"x": 1}}']
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r.p.geom_ok for r in rows.select(parse_feature_json(F.col("t")).alias("p")).collect()] == [
        True, False, False, True, False]


def test_dates_do_not_move_with_the_session_zone(spark):
    values = {name: "cast(null as string)" for name, _, _ in FEATURE_ATTRIBUTES}
    values |= {"dtg": "timestamp_ntz'2024-04-26 00:00:00'", "geom": "named_struct('x', 1d, 'y', 2d)"}
    row = spark.range(1).select(*[F.expr(v).alias(k) for k, v in values.items()])
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Africa/Cairo")  # its clocks skipped this midnight
        text = row.select(feature_json().alias("t")).first().t
        back = row.select(parse_feature_json(feature_json()).alias("p")).first().p
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert '"dtg":"2024-04-26T00:00:00"' in text and str(back.attrs.dtg) == "2024-04-26 00:00:00"


def test_offsets_count_on_over_publishes_and_repeats(spark, scratch):
    rows = spark.range(50).select(F.lit(None).cast("binary").alias("key"), F.col("id").cast("string").cast("binary").alias("value"))
    for seq in (0, 600_000, 600_000):
        topics.publish(rows.repartition(4), f"{scratch}/topic", seq, "t")
    got = topics.read_topic(spark, f"{scratch}/topic").collect()
    assert sorted(r.offset for r in got) == list(range(100))


def test_many_small_boxes_keep_a_fine_grid(spark):
    boxes = spark.range(13_000).select(
        (F.col("id") % 300 - 150.0).alias("west"), (F.col("id") % 130 - 65.0).alias("south"), "id") \
        .withColumns({"east": F.col("west") + 0.01, "north": F.col("south") + 0.01})
    assert choose_bits(boxes) >= 20
    points = spark.createDataFrame([(-149.995, -64.995), (0.5, 0.5)], "x double, y double").select(F.struct("x", "y").alias("geom"))
    hits = join_points_boxes(points, boxes).select("id").collect()
    assert hits and all(r.id % 300 == 0 and r.id % 130 == 0 for r in hits)


def test_own_feature_type_with_an_edited_field(spark, scratch):
    import hashlib
    import os

    from eventmap.plans.ingest import ingest_feature_type
    from eventmap.sources.store import read_features

    os.makedirs(f"{scratch}/files")
    kept = _line({37: "Lyon, Rhone", 40: "45.7", 41: "4.8", 33: "not declared"}) + "\tdropped"
    lines = [kept, kept, _line({36: "x", 40: "45.7", 41: "4.8"}), _line()]
    with open(f"{scratch}/files/20240101.export.csv", "w", encoding="utf-8") as out:
        out.write("\n".join(lines) + "\n")
    attributes = [("place", 37, "string"), ("kind", 36, "int"), ("dtg", 2, "date"), ("geom", (41, 40), "point")]
    sql = "SELECT * EXCEPT (_c36), upper(substring_index(_c36, ',', 1)) AS _c36 FROM raw_data"
    for _ in range(2):
        got = ingest_feature_type(spark, f"{scratch}/files", "places", attributes, (0.0, 40.0, 10.0, 50.0), sql,
                                  f"{scratch}/store").collect()
        fields = kept.split("\t")[:42]
        fields[36] = "LYON"
        assert [(r.place, r.fid) for r in got] == [("LYON", hashlib.md5("\t".join(fields).encode()).hexdigest())] * 2
    rejects = spark.read.parquet(f"{scratch}/store/places.quarantine").collect()
    assert [(r.line_no, r.reason) for r in rejects] == [(3, "bad_number")]
    assert read_features(spark, f"{scratch}/store", "places").count() == 2
