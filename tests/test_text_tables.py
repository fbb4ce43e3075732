import datetime as dt

import pytest

from eventmap.plans import store_queries
from eventmap.sources.text_tables import read_text_table, write_text_table

VALUES = ["", " ", "  padded\t", "tab\tin", "line\nend", "\r\n", "\r", "\\", "\\\\", "\\n", "\\\\n", "\\N", "N", "\\\n", '"', '""',
          '"quoted"', 'unmatched " quote', ',', "'", "00123", "null", "\0", "#", "é ß Ж İ \U0001f600", "\x85", " ", "name",
          "\\\\\\t\\0", "x" * 50_000, None]


def test_every_value_comes_back(spark, scratch):
    rows = [(v, i if v else None, VALUES[-1 - i]) for i, v in enumerate(VALUES)] + [("name", None, "other")] * 2
    df = spark.createDataFrame(rows, "name string, n int, other string").repartition(4)
    for _ in range(2):  # the second export replaces the first
        write_text_table(df, f"{scratch}/t")
    back = read_text_table(spark, f"{scratch}/t", "other string, name string, n int")
    assert sorted(((r.name, r.n, r.other) for r in back.collect()), key=repr) == sorted(rows, key=repr)
    for line in spark.read.text(f"{scratch}/t", wholetext=True).collect():
        assert line.value.startswith("name\tn\tother\n")


def test_one_column_of_empty_text_and_other_types(spark, scratch):
    write_text_table(spark.createDataFrame([("",), (None,), (" ",)], "only string"), f"{scratch}/a")
    assert {r.only for r in read_text_table(spark, f"{scratch}/a", "only string").collect()} == {"", None, " "}
    rows = [(1e-300, float("nan"), True, dt.datetime(1, 1, 1, 0, 0, 0, 1), dt.date(2024, 2, 29)), (None,) * 5,
            (0.1 + 0.2, float("-inf"), False, dt.datetime(2024, 3, 31, 2, 30), dt.date(1900, 1, 1))]
    df = spark.createDataFrame(rows, "a double, b double, c boolean, d timestamp_ntz, e date")
    write_text_table(df, f"{scratch}/b", sep="|")
    assert sorted(map(repr, read_text_table(spark, f"{scratch}/b", df.schema, sep="|").collect())) == sorted(map(repr, df.collect()))
    write_text_table(df.limit(0), f"{scratch}/c")
    assert read_text_table(spark, f"{scratch}/c", df.schema).count() == 0
    with pytest.raises(ValueError, match="can't hold"):
        write_text_table(spark.sql("select array(1) as a"), f"{scratch}/d")


def test_store_export_keeps_all_rows(spark, tables_dir):
    stored = spark.read.parquet(f"{tables_dir}/stored_features.parquet")
    back = store_queries.store_text_export(spark, tables_dir)
    want = stored.selectExpr(*[{"lon": "geom.x as lon", "lat": "geom.y as lat"}.get(c, c) for c in back.columns])
    assert back.schema["dtg"].dataType == stored.schema["dtg"].dataType
    assert back.exceptAll(want).count() == want.exceptAll(back).count() == 0
