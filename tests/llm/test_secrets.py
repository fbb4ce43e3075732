"""All credentials below are made up for the tests."""

import re

from pyspark.sql import functions as F

from eventmap.llm.secrets import STRONG, find_secrets, redacted

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.I | re.A)
ACCESS_ID = "AKIA" + "Q7ZP2M4N8R6T1V3X"
OPAQUE = "x9Kd" + "72LmQpZr81TgWcVb4NhYs6JfAe0RuXo5"


def strong_spans(text):
    text = text or ""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return [(STRONG[k], s, e) for s, k, e in sorted(found)]


def spans(rows, kinds=None):
    return [[(s.kind, s.start, s.end) for s in r.secrets if kinds is None or s.kind in kinds] for r in rows]


def test_strong_spans_equal_a_plain_scan(spark):
    texts = [None, "", "no secrets", 'secret: token = abcdefgh12 token="short" PassWord=\'longenough1\'',
             "é😀 api_key: " + "ab" * 20 + " AKIA1234 AKIAAKIA AKIAAKIAAKIAAKIA", "f" * 31 + " " + "f" * 32,
             "token = " + "0123456789abcdef" * 3 + " and " + "password==x=12345678 " * 200]
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    got = find_secrets(rows, "id").orderBy("id").collect()
    assert spans(got, STRONG) == [strong_spans(t) for t in texts]


def test_weak_parts_are_reported_only_together(spark):
    far = "word " * 200
    texts = [
        OPAQUE,                                            # alone
        f"{ACCESS_ID} then {OPAQUE}",                      # identifier nearby
        f"{OPAQUE} then {ACCESS_ID}",                      # in either order
        f"{ACCESS_ID} {far} {OPAQUE}",                     # too far away
        f"{ACCESS_ID}\n \n{OPAQUE}",                       # in another block
        f"login: maria password: hunter2hunter2 at db://host/x",
        f"login: maria password: hunter2hunter2",          # no endpoint
    ]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "id long, text string, scope string")
    got = spans(find_secrets(rows, "id").orderBy("id").collect())
    kinds = [[k for k, _, _ in s] for s in got]
    assert kinds == [[], ["access", "key"], ["key", "access"], ["access"], ["access"],
                     ["account", "assign", "endpoint"], ["assign"]]


def test_linking_equals_all_pairs(spark):
    gaps = [3, 90, 396, 397, 398, 420, 800, 5, 399]
    text, ids, keys = "", [], []
    for i, gap in enumerate(gaps * 3):
        text += " " * gap
        (ids if i % 4 == 0 else keys).append(len(text))
        text += ACCESS_ID if i % 4 == 0 else OPAQUE
    rows = spark.createDataFrame([(1, text)], "id long, text string")
    got = spans(find_secrets(rows, "id", reach=400).collect(), ["key"])[0]
    assert [s for _, s, _ in got] == [k for k in keys if any(abs(k - i) <= 400 for i in ids)]


def test_repeated_rows_null_keys_and_clashing_columns(spark):
    text = f"{ACCESS_ID} {OPAQUE}"
    rows = spark.createDataFrame([(None, text, 1), (None, text, 1), (2, None, 1), (2, text, 1)],
                                 "id long, text string, secrets int")
    got = find_secrets(rows, "id").collect()
    assert sorted(len(r.secrets) for r in got) == [0, 2, 2, 2]
    assert find_secrets(rows.limit(0), "id").count() == 0


def test_redaction_covers_overlapping_spans(spark):
    rows = spark.createDataFrame([(1, f"é token={'a1' * 16}, then {ACCESS_ID}."), (2, "clean"), (3, None)],
                                 "id long, text string")
    got = find_secrets(rows, "id").select("id", redacted(F.col("text"), F.col("secrets")).alias("t"))
    assert {r.id: r.t for r in got.collect()} == {
        1: "é [REDACTED], then [REDACTED].", 2: "clean", 3: None}
