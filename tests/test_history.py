import datetime

import pytest

from eventmap.operators.history import add_to_history, read_as_of, read_history


def _line(event, place, mentions="1", day="20240101", lon="151.0"):
    """An export line that is made up for the test."""
    fields = [""] * 42
    fields[0], fields[1], fields[36], fields[31], fields[39], fields[40] = event, day, place, mentions, "-33.0", lon
    return "\t".join(fields)


A, B, C = _line("1", "a"), _line("1", "b"), _line("2", "c")
LINES = [
    ("20240101.export.csv", 1, B), ("20240101.export.csv", 2, A),  # the later line of a day stands
    ("20240102.export.csv", 1, A),                                 # no change
    ("20240103.export.csv", 1, B), ("20240103.export.csv", 2, C),
    ("20240104.export.csv", 1, A), ("20240104.export.csv", 1, A),  # an earlier version returns; a repeated row
    ("20240105.export.csv", 1, _line("2", "c", "many")),           # can't be converted
    ("20240105.export.csv", 2, _line("", "no id")),
    ("notes.txt", 1, C),                                           # has no file day
]


def _day(n):
    return datetime.date(2024, 1, n)


@pytest.fixture()
def lines(spark):
    return spark.createDataFrame(LINES, "file_name string, line_no long, line string")


def _rows(df):
    return sorted(df.collect(), key=lambda r: (r.globalEventId, r.valid_from))


def test_versions_open_and_close_as_content_changes(spark, lines, scratch):
    add_to_history(lines, f"{scratch}/history")
    rows = _rows(read_history(spark, f"{scratch}/history"))
    assert [(r.globalEventId, r.valid_from, r.valid_to) for r in rows] == [
        ("1", _day(1), _day(3)), ("1", _day(3), _day(4)), ("1", _day(4), None), ("2", _day(3), None)]
    assert rows[0].fid == rows[2].fid != rows[1].fid


def test_days_added_one_by_one_give_the_same_history(spark, lines, scratch):
    add_to_history(lines, f"{scratch}/at-once")
    want = _rows(read_history(spark, f"{scratch}/at-once"))
    for n in (1, 2, 3, 3, 4, 5, 2):  # a repeated day changes nothing
        add_to_history(lines.where(f"file_name like '2024010{n}%'"), f"{scratch}/by-day")
    assert _rows(read_history(spark, f"{scratch}/by-day")) == want


def test_events_as_they_stood_on_a_day(spark, lines, scratch):
    add_to_history(lines, f"{scratch}/history")
    stood = {n: {r.globalEventId: r.valid_from for r in read_as_of(spark, f"{scratch}/history", _day(n)).collect()}
             for n in (2, 3, 9)}
    assert stood == {2: {"1": _day(1)}, 3: {"1": _day(3), "2": _day(3)}, 9: {"1": _day(4), "2": _day(3)}}


def test_a_history_without_lines_is_empty(spark, lines, scratch):
    add_to_history(lines.limit(0), f"{scratch}/history")
    assert read_history(spark, f"{scratch}/history").count() == 0
