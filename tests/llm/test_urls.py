from pyspark.sql import functions as F

from eventmap.llm.urls import Rule, canonical, judge, mark_listed

RULES = [Rule("allow", "com"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/")]


def frame(spark, urls, name="url"):
    return spark.createDataFrame([(i, u) for i, u in enumerate(urls)], f"page_id long, {name} string")


def test_canonical_spelling(spark):
    urls = ["HTTP://WWW.A.example:80/x/?b=2&a=1&utm_source=q#top", "https://a.example/x?a=1&b=2",
            "https://a.example/X", "no scheme", None, "http://", "x://h?q"]
    got = [r[0] for r in frame(spark, urls).orderBy("page_id").select(canonical(F.col("url"))).collect()]
    assert got == ["a.example/x?a=1&b=2", "a.example/x?a=1&b=2", "a.example/X", None, None, None, "h?q"]


def test_marks_equal_set_membership_even_with_a_tiny_filter(spark):
    pages = frame(spark, [f"http://h{i % 700}.example/p" for i in range(3000)] + [None, "", "x"])
    listed = frame(spark, [f"https://www.h{i}.example/p/" for i in range(0, 900, 3)] * 2 + [None, "bad"])
    for blocks in (1, 16, 1 << 18):
        rows = mark_listed(pages, listed, blocks=blocks).collect()
        assert len(rows) == pages.count()
        assert all(r.listed == (r.page_id < 3000 and r.page_id % 700 % 3 == 0) for r in rows)
    assert not any(r.listed for r in mark_listed(pages, listed.limit(0)).collect())


def test_longest_fitting_rule_decides(spark):
    urls = ["http://example.com/en/1", "http://WWW.example.com/en/1", "http://a.example.com/en/1?x", "http://b.com/",
            "http://b.com", "http://notexample.com/en/", "http://bad.example/x", "http://ok.example/x#y", None, "example.com/en/"]
    pages = frame(spark, urls).withColumn("host", F.lit("clash")).withColumn("verdict", F.lit(0)).withColumn("listed", F.col("page_id"))
    judged = judge(pages, frame(spark, ["https://bad.example/x"]), RULES).collect()
    assert all(r.listed == r.page_id for r in judged)
    rows = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judged}
    assert rows == {
        0: ("example.com", "/en/1", "example.com/en/", "block"),
        1: ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        2: ("a.example.com", "/en/1", "example.com/en/", "block"),
        3: ("b.com", "/", "com/", "allow"), 4: ("b.com", "", None, "allow"),
        5: ("notexample.com", "/en/", "com/", "allow"),
        6: ("bad.example", "/x", None, "block"), 7: ("ok.example", "/x", None, "allow"),
        8: ("", "", None, "allow"), 9: ("", "", None, "allow")}
    assert judge(pages.limit(0), pages.limit(0), RULES).count() == 0
