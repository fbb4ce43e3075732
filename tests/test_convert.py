
from eventmap.operators.convert import convert_lines, in_box
from eventmap.operators.ingest import classify_lines


def _line(changes=None):
    """A valid 42-field export line (made up for the test) with fields replaced."""
    f = [""] * 42
    base = {1: "500001", 2: "20240101", 6: "AUSGOV", 7: "SYDNEY", 17: "POLICE", 26: "1",
            27: "0431", 28: "043", 29: "04", 30: "2", 31: "-2.5", 32: "7", 33: "3", 34: "5",
            35: "-1.25", 40: "-33.8700", 41: "151.2100", 42: "src1"}
    base.update(changes or {})
    for k, v in base.items():
        f[k - 1] = v
    return "\t".join(f)


def _convert(spark, lines):
    df = spark.createDataFrame([(f"20240101.export.csv", i + 1, l) for i, l in enumerate(lines)],
                               "file_name string, line_no bigint, line string")
    return {r.line_no: r for r in convert_lines(df, keep=("file_name", "line_no")).collect()}


def test_reject_reasons(spark):
    cases = {
        _line(): None,
        _line({2: ""}): "bad_date", _line({2: "20240230"}): "bad_date",
        _line({2: "2024011"}): "bad_date", _line({2: "2024-01-01"}): "bad_date",
        _line({40: ""}): "bad_point", _line({40: "NaN"}): "bad_point",
        _line({40: "91"}): "bad_point",
        _line({32: "abc"}): "bad_number", _line({32: "7.6"}): "bad_number",
        _line({32: "2147483648"}): "bad_number", _line({32: "1e3"}): "bad_number",
        _line({2: "", 32: "abc"}): "bad_date",
    }
    lines = list(cases)
    lines.append("\t".join(_line().split("\t")[:38]))
    got = _convert(spark, lines)
    for i, (line, want) in enumerate(cases.items(), start=1):
        assert got[i].reject_reason == want, line
    assert got[len(lines)].reject_reason == "bad_point"  # line ends before field 40


def test_values_and_ids(spark):
    l0 = _line()
    got = _convert(spark, [l0, _line({17: "", 32: ""}), l0, _line({42: "src2"}),
                           _line({7: "  SYDNEY  "})])
    r = got[1]
    assert r.eventCode == "0431" and r.eventRootCode == "04" and r.isRootEvent == 1
    assert r.goldsteinScale == -2.5 and r.numMentions == 7 and r.avgTone == -1.25
    assert (r.geom.x, r.geom.y) == (151.21, -33.87)
    assert str(r.dtg) == "2024-01-01 00:00:00"
    assert got[2].reject_reason is None and got[2].actor2Name is None and got[2].numMentions is None
    assert got[3].fid == r.fid
    assert got[4].fid != r.fid and got[4].globalEventId == r.globalEventId
    assert got[5].actor1Name == "SYDNEY" and got[5].fid != r.fid
    import hashlib
    assert r.fid == hashlib.md5(l0.encode("utf-8")).hexdigest()


def test_rejected_rows_have_null_attributes(spark):
    got = _convert(spark, [_line({32: "abc"})])[1]
    assert got.fid is not None and got.globalEventId is None and got.geom is None


def test_strict_box(spark):
    pts = [("151.21", "-33.87", True), ("112.81", "-43.89", True), ("112.8", "-30", False),
           ("154.0", "-30", False), ("130", "-43.9", False), ("130", "-9.1", False),
           ("-33.87", "151.21", False), ("", "-30", False), ("abc", "-30", False),
           ("NaN", "-30", False), (" 151.21 ", "-33.87", True)]
    lines = [_line({41: x, 40: y}) for x, y, _ in pts]
    df = spark.createDataFrame([("f", i, l) for i, l in enumerate(lines)],
                               "file_name string, line_no bigint, line string")
    kept = {r.line_no for r in in_box(df).collect()}
    assert kept == {i for i, p in enumerate(pts) if p[2]}


def test_classify_outcomes(spark):
    lines = [_line(), _line({41: "10.0"}), _line({32: "abc"}), _line({2: "x"})]
    df = spark.createDataFrame([("20240103.export.csv", i, l) for i, l in enumerate(lines)],
                               "file_name string, line_no bigint, line string")
    got = {r.line_no: r for r in classify_lines(df).collect()}
    assert [got[i].outcome for i in range(4)] == ["stored", "outside_box", "bad_number", "bad_date"]
    assert got[2].line == lines[2] and got[0].line is None
    assert str(got[0].file_day) == "2024-01-03" and got[0].load_id == "20240103"
