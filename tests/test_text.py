import pytest

from eventmap.functions.text import tokens
from eventmap.operators.words import top_words, word_counts


@pytest.mark.parametrize("line,want", [
    ("a  b", ["a", "", "b"]), (" a", ["", "a"]), ("a  ", ["a"]), ("", [""]), ("   ", []),
    ("a\tb", ["a\tb"]), ("Word word WORD", ["word", "word", "word"]), ("end\r", ["end\r"]),
    (None, None), ("ΟΔΟΣ", ["οδος"])])
def test_token_rules(spark, line, want):
    df = spark.createDataFrame([(line,)], "v string")
    got = df.select(tokens("v").alias("t")).first().t
    if want is not None and line == "ΟΔΟΣ":
        want = ["οδος"[:-1] + "ς"]
    assert got == want


def _records(spark, lines):
    return spark.createDataFrame(
        [(None, None if l is None else l.encode(), 0, i) for i, l in enumerate(lines)],
        "key binary, value binary, partition int, offset bigint")


def test_sample_word_counts(spark):
    recs = _records(spark, ["two boats left the bay", "the bay froze", "boats wait", None])
    got = {r.word: r["count"] for r in word_counts(recs).collect()}
    assert got == {"boats": 2, "the": 2, "bay": 2, "two": 1, "left": 1, "froze": 1, "wait": 1}


def test_top_words_ties_by_word(spark):
    recs = _records(spark, ["b a c", "a b", "z"])
    got = [(r["rank"], r.word, r["count"]) for r in top_words(recs, 3).collect()]
    assert got == [(1, "a", 2), (2, "b", 2), (3, "c", 1)]
