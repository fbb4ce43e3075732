import json
import time
from pathlib import Path

from eventmap.llm.warc import RESPONSE, derive, digest, metadata, plain_text, write_warc

PAGE = """<html><head><title>A &amp; B</title><style>p{}</style></head><body><!-- <p>no</p> -->
<script>var t="</p>";</script><p>One <b>bold</b>
word<br>two &lt;3</p><div><a class=x href="/a?b=1&amp;c=2">link</a></div></body></html>"""
HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nX-Odd: a: b"


def test_text_and_linked_records(spark):
    assert plain_text(PAGE) == "One bold word\ntwo <3\nlink"
    rows = spark.createDataFrame([("<urn:uuid:1>", "http://h/x", "2024-01-01T00:00:00Z", HEAD, PAGE)], RESPONSE)
    meta, text = derive(rows).orderBy("content_type").collect()
    assert (meta.warc_type, text.warc_type) == ("metadata", "conversion")
    assert meta.refers_to == text.refers_to == "<urn:uuid:1>" and meta.record_id != text.record_id
    assert meta.source_digest == text.source_digest == digest(PAGE.encode())
    assert text.block_digest == digest(text.block.encode()) and text.content_length == len(text.block.encode())
    assert json.loads(meta.block) == {
        "status": "HTTP/1.1 200 OK", "headers": [["Content-Type", "text/html"], ["X-Odd", "a: b"]],
        "title": "A & B", "links": ["/a?b=1&c=2"]}


def test_nulls_repeats_and_other_columns(spark):
    rows = spark.createDataFrame([(1, None, None, None, None, None, 7)] * 2,
                                 f"page_id long, {RESPONSE}, block int")
    got = derive(rows).collect()
    assert len(got) == 4 and {r.page_id for r in got} == {1} and len({r.record_id for r in got}) == 2
    assert derive(rows.limit(0)).count() == 0


def test_written_file_can_be_cut_by_its_lengths(spark, scratch):
    rows = spark.createDataFrame([(f"<urn:uuid:{i}>", "http://h/é", "2024-01-01T00:00:00Z", HEAD, PAGE + "é" * i)
                                  for i in range(3)], RESPONSE).coalesce(1)
    write_warc(derive(rows), f"{scratch}/warc")
    data = next(Path(f"{scratch}/warc").glob("part-*")).read_bytes()
    kinds = []
    while data:
        head, _, rest = data.partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        size = int(fields["Content-Length"])
        assert digest(rest[:size]) == fields["WARC-Block-Digest"] and rest[size:size + 4] == b"\r\n\r\n"
        kinds.append(fields["WARC-Type"])
        data = rest[size + 4:]
    assert kinds == ["metadata", "conversion"] * 3


def test_broken_pages_are_read_in_one_pass():
    # Markup that is deliberately left open, made up for the test.
    page = "a<!-- b<script>c</script>d<a x <a href='1'>e</a><a href=2 title=\"<p>\">f<title>g</title >h<title>i<p"
    assert plain_text(page) == "aef hi<p"
    assert json.loads(metadata("", page))["links"] == ["1", "2"]
    started = time.monotonic()
    for part in ("<!-- ", "<script> ", "<a x ", "<a href=x ", "<p ", "<title> ", "<title ", "<b "):
        whole = part * (200_000 // len(part))
        assert plain_text(whole + ">") is not None and json.loads(metadata("", whole))["title"] is None
    assert time.monotonic() - started < 10  # a second pass for each tag would take minutes
