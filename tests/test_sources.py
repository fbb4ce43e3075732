import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from eventmap.functions.geometry import cover_cells
from eventmap.schema import FEATURE_COLUMNS
from eventmap.sources import export_files as ef
from eventmap.sources import store as fstore


def _write_day_files(folder, days, lines_per_file=300):
    os.makedirs(folder, exist_ok=True)
    truth = {}
    for d in days:
        name = f"{d}.export.csv"
        rows = [f"{d}-{i}\tfield with \"quote\tx" if i % 7 else "" for i in range(1, lines_per_file + 1)]
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write("\n".join(rows) + "\n")
        truth[name] = rows
    return truth


def test_line_numbers_across_many_splits(spark, scratch):
    truth = _write_day_files(f"{scratch}/files", ["20240101", "20240102"])
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1024")
    try:
        got = ef.scan_lines(spark, f"{scratch}/files/*").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(got) == sum(len(v) for v in truth.values())
    for r in got:
        assert truth[r.file_name][r.line_no - 1] == r.line


def test_date_range_reads_only_its_days_and_fails_on_gap(spark, scratch):
    _write_day_files(f"{scratch}/files", ["20240101", "20240102", "20240104"], 5)
    got = ef.scan_date_range(spark, f"{scratch}/files", "2024-01-01", "2024-01-02")
    assert {r.file_name for r in got.collect()} == {"20240101.export.csv", "20240102.export.csv"}
    with pytest.raises(FileNotFoundError):
        ef.scan_date_range(spark, f"{scratch}/files", "2024-01-02", "2024-01-04")


def test_export_fields_are_positional_text(spark):
    df = spark.createDataFrame([("a\t\t\"q\t x ",)], "line string")
    r = df.select(*ef.export_fields("line")).first()
    assert (r._c0, r._c1, r._c2, r._c3, r._c41) == ("a", None, "\"q", " x ", None)


def _features(spark, rows):
    data = []
    for fid, lon, lat, day, load in rows:
        vals = {c: None for c in FEATURE_COLUMNS}
        vals.update(fid=fid, globalEventId=fid)
        data.append((fid, lon, lat, day, load))
    df = spark.createDataFrame(data, "fid string, lon double, lat double, d string, load_id string")
    cols = []
    for c in FEATURE_COLUMNS:
        if c == "fid":
            cols.append(F.col("fid"))
        elif c == "geom":
            cols.append(F.struct(F.col("lon").alias("x"), F.col("lat").alias("y")).alias("geom"))
        elif c == "dtg":
            cols.append(F.to_timestamp_ntz(F.col("d")).alias("dtg"))
        elif c in ("isRootEvent", "quadClass", "numMentions", "numSources", "numArticles"):
            cols.append(F.lit(1).alias(c))
        elif c in ("goldsteinScale", "avgTone"):
            cols.append(F.lit(0.5).alias(c))
        else:
            cols.append(F.col("fid").alias(c))
    return df.select(*cols, "load_id")


def test_store_round_trip_keeps_bits_and_refuses_other_size(spark, scratch):
    rows = [("a", 151.2, -33.8, "2024-01-01", "20240101"), ("b", -0.1, 51.5, "2024-01-02", "20240102"),
            ("b", -0.1, 51.5, "2024-01-02", "20240102")]
    df = _features(spark, rows)
    fstore.write_features(df, scratch, "t", bits=8, by_load=True)
    back = fstore.read_features(spark, scratch, "t")
    assert back.columns == FEATURE_COLUMNS + ["load_id"]
    assert dict(back.dtypes)["load_id"] == "string"
    assert sorted(r.fid for r in back.collect()) == ["a", "b", "b"]
    assert fstore.stored_bits(spark, scratch, "t") == 8
    with pytest.raises(ValueError):
        fstore.write_features(df, scratch, "t", bits=4, mode="append")


def test_pruned_read_equals_full_scan_and_prunes(spark, scratch):
    rows = [(str(i), 150.0 + (i % 30) * 0.05, -34.5 + (i % 20) * 0.05, f"2024-01-{1 + i % 9:02d}",
             "20240101") for i in range(400)]
    rows += [("edge", 150.5, -34.0, "2024-01-01", "20240101")]
    fstore.write_features(_features(spark, rows), scratch, "t", bits=8)
    box, days = (150.5, -34.2, 151.4, -33.5), ("2024-01-02", "2024-01-05")
    pruned = fstore.read_pruned(spark, scratch, "t", box=box, days=days)
    full_cells = spark.range(1).select(F.explode(cover_cells(*map(F.lit, box), 8)).alias("z2")).collect()
    full = fstore.read_features(spark, scratch, "t").where(
        F.to_date("dtg").between("2024-01-02", "2024-01-05")
        & (F.col("geom.x") > 150.5) & (F.col("geom.x") < 151.4)
        & (F.col("geom.y") > -34.2) & (F.col("geom.y") < -33.5))
    want = sorted(map(tuple, full.collect()))
    # Files of other days and cells are made unreadable: a read that opens one fails.
    for path in Path(f"{scratch}/t").rglob("*.parquet"):
        day, cell = (part.partition("=")[2] for part in path.parts[-3:-1])
        if not days[0] <= day <= days[1] or cell not in {str(r.z2) for r in full_cells}:
            path.write_bytes(b"no parquet")
            path.with_name(f".{path.name}.crc").unlink()
    assert sorted(map(tuple, pruned.collect())) == want


def test_replace_loads_keeps_other_loads_and_is_repeatable(spark, scratch):
    old = [("x1", 151.0, -33.0, "2023-12-28", "20240101"), ("x2", 151.0, -33.0, "2024-01-01", "20231231"),
           ("x3", 120.0, -30.0, "2023-12-01", "20240101")]
    fstore.write_features(_features(spark, old), scratch, "t", bits=4, by_load=True)
    new = _features(spark, [("n1", 140.0, -20.0, "2024-01-01", "20240101")])
    for _ in range(2):
        fstore.replace_loads(new, scratch, "t", ["20240101"], bits=4)
        got = sorted((r.fid, r.load_id) for r in fstore.read_features(spark, scratch, "t").collect())
        assert got == [("n1", "20240101"), ("x2", "20231231")]


def test_ingest_sql_prefilter_and_missing_columns(spark, scratch):
    from eventmap.plans.ingest import ingest_days
    from tests.test_convert import _line

    os.makedirs(f"{scratch}/files", exist_ok=True)
    lines = [_line(), _line({1: "500002", 7: "PERTH"}), _line({32: "abc"})]
    with open(f"{scratch}/files/20240101.export.csv", "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    res = ingest_days(spark, f"{scratch}/files", f"{scratch}/store", "2024-01-01", "2024-01-01",
                      sql="SELECT * FROM raw_data WHERE _c6 <> 'PERTH'")
    got = fstore.read_features(spark, f"{scratch}/store", "events").collect()
    assert [r.globalEventId for r in got] == ["500001"]
    assert [(r.line_no, r.reason) for r in res.quarantine().collect()] == [(3, "bad_number")]
    with pytest.raises(ValueError):
        ingest_days(spark, f"{scratch}/files", f"{scratch}/store2", "2024-01-01", "2024-01-01",
                    sql="SELECT file_name FROM raw_data")


def test_ingest_sql_prefilter_keeps_line_numbers_of_the_files(spark, scratch):
    from eventmap.plans.ingest import ingest_days
    from tests.test_convert import _line

    os.makedirs(f"{scratch}/files", exist_ok=True)
    # The first line is dropped by the SQL; the rejected lines keep the
    # numbers they have in their file.
    lines = [_line({7: "PERTH"}), _line({1: "500002", 32: "abc"}), _line(), _line({33: "x"})]
    with open(f"{scratch}/files/20240101.export.csv", "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    res = ingest_days(spark, f"{scratch}/files", f"{scratch}/store", "2024-01-01", "2024-01-01",
                      sql="SELECT * FROM raw_data WHERE _c6 <> 'PERTH'")
    assert sorted((r.line_no, r.reason) for r in res.quarantine().collect()) == [
        (2, "bad_number"), (4, "bad_number")]


def test_text_messages_split_lines(spark):
    from eventmap.sources import topics
    df = spark.createDataFrame([("a b\nc\n\nd",)], "text string")
    got = [r.value.decode() for r in topics.text_messages(df, "text").collect()]
    assert got == ["a b", "c", "", "d"]


def test_latest_copies_is_idempotent(spark):
    rows = [("a", 151.0, -33.0, "2024-01-01", "20240101"), ("a", 151.0, -33.0, "2024-01-01", "20240103"),
            ("b", 140.0, -20.0, "2024-01-02", "20240102"), ("b", 140.0, -20.0, "2024-01-02", "20240102")]
    df = _features(spark, rows)
    once = fstore.latest_copies(df)
    twice = fstore.latest_copies(once)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert sorted((r.fid, r.load_id) for r in once.collect()) == [("a", "20240103"), ("b", "20240102")]


def test_loads_one_at_a_time_in_any_order_equal_one_load(spark, scratch):
    from eventmap.plans.ingest import incremental_ingest
    from tests.test_convert import _line

    os.makedirs(f"{scratch}/files")
    days = {"20240101": [_line(), _line({1: "2", 2: "20231229"})],
            "20240102": [_line({1: "3", 2: "20240102"}), _line({1: "4", 2: "20240101"})],
            "20240103": [_line({1: "5", 2: "20240103"}), _line({32: "abc"})]}
    for d, lines in days.items():
        with open(f"{scratch}/files/{d}.export.csv", "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines) + "\n")
    old = _features(spark, [("o1", 151.0, -33.0, "2024-01-01", "20240101"),
                            ("o2", 151.0, -33.0, "2024-01-02", "20231231")])

    def fresh(label):
        root = f"{scratch}/{label}"
        fstore.write_features(old, root, "events", bits=4, by_load=True)
        return root

    a = fresh("all")
    all_at_once = incremental_ingest(spark, f"{scratch}/files", a, "2024-01-01", "2024-01-03")
    b = fresh("each")
    for d in ["2024-01-03", "2024-01-01", "2024-01-02", "2024-01-01"]:
        one_by_one = incremental_ingest(spark, f"{scratch}/files", b, d, d)
    key = lambda df: sorted((r.fid, r.globalEventId, r.load_id) for r in df.collect())
    assert key(all_at_once) == key(one_by_one)
    assert sorted(r.globalEventId for r in all_at_once.collect()) == ["2", "3", "4", "5", "500001", "o2"]


@pytest.mark.parametrize("end_at", ["writing", "listing", "half a list", None])
def test_a_rewrite_that_ends_early_leaves_the_old_version(spark, scratch, monkeypatch, end_at):
    from eventmap.sources import versions

    rows = [(f"f{i}", 150.0 + i % 5, -30.0, f"2024-01-0{1 + i % 3}", f"2024010{1 + i % 2}") for i in range(40)]
    fstore.write_features(_features(spark, rows), scratch, "t", bits=4, by_load=True)
    def content():
        return sorted((r.fid, r.load_id) for r in fstore.read_features(spark, scratch, "t").collect())

    def ended_early():
        before = content()
        lists = Path(f"{scratch}/t/_versions")
        if end_at == "half a list":
            lists.mkdir(exist_ok=True)
            (lists / f"{len(list(lists.glob('0*'))) + 1:010d}").write_text("load_id=20240102")
        elif end_at:
            real = versions.glob_names
            with monkeypatch.context() as ending:
                # The run ends before it has read the old list, or before it writes the new one.
                ending.setattr(versions, "glob_names", lambda s, p: real(s, p) if end_at == "listing" and ".version" not in p else 1 / 0)
                with pytest.raises(ZeroDivisionError):
                    versions.write_version(spark.read.parquet(f"{scratch}/t"), f"{scratch}/t", "load_id", "day", "z2")
        assert content() == before
        return before

    assert len(ended_early()) == 40
    fstore.replace_loads(_features(spark, rows[:1]), scratch, "t", ["20240101"])
    before = ended_early()
    assert len(before) == 21
    for _ in range(2):
        fstore.compact_loads(spark, scratch, "t")
        assert content() == before
    assert fstore.stored_bits(spark, scratch, "t") == 4
    fstore.write_features(_features(spark, rows[:2]), scratch, "t", bits=4, by_load=True, mode="append")
    assert len(content()) == 23
