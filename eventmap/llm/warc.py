"""Deriving metadata and plain-text records from archived web responses."""

from __future__ import annotations

import base64
import hashlib
import html
import json
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RESPONSE = "record_id string, target_uri string, date string, http_head string, payload string"
DERIVED = ("warc_type string, record_id string, refers_to string, target_uri string, date string, "
           "content_type string, source_digest string, block_digest string, content_length long, block string")

_UNSEEN = re.compile(r"(?i)<!--|<(script|style|template|noscript|title)\b")
_BREAKS = re.compile(r"(?i)</?(p|div|br|hr|li|ul|ol|h[1-6]|tr|table|section|article|header|footer|nav|"
                     r"blockquote|pre|dd|dt|dl|main|aside|figure|form|body|head|html)\b[^>]*>")
_TAG = re.compile(r"</?[A-Za-z!?][^>]*>")
_TITLE = re.compile(r"(?i)<title\b[^>]*>")
_LINK = re.compile(r"(?i)<a\s")
_HREF = re.compile(r"(?i)\bhref\s*=\s*")
_VALUE = re.compile(r"""(?:"([^"]*)"|'([^']*)'|([^\s>]+))""")


class _Ends:
    """The next end of each kind after a position.  Positions only grow, so a page is
    searched once for each kind, however many starts have no end."""

    def __init__(self, page: str):
        self.page, self.next = page, {}

    def after(self, kind: str, at: int) -> tuple[int, int] | None:
        """Where the next end starts and stops; None if there is none."""
        if kind not in self.next or (self.next[kind] and self.next[kind][0] < at):
            found = re.compile(kind, re.IGNORECASE).search(self.page, at)
            self.next[kind] = found and found.span()
        return self.next[kind]


def _seen(page: str) -> str:
    """The page with a space for each comment, script, style, template and title that ends."""
    ends, parts, at, start = _Ends(page), [], 0, _UNSEEN.search(page)
    while start:
        end = ends.after(rf"</{start[1]}\s*>" if start[1] else "-->", start.end())
        if end:
            parts += [page[at:start.start()], " "]
            at = end[1]
        start = _UNSEEN.search(page, end[1] if end else start.end())
    return "".join([*parts, page[at:]])


def _links(page: str) -> list[str]:
    """The targets of all links, in order."""
    ends, links, tag = _Ends(page), [], _LINK.search(page)
    while tag:
        end = (ends.after(">", tag.end()) or (len(page),))[0]
        at, name = end, _HREF.search(page, tag.end(), end)
        while name:
            value = _VALUE.match(page, name.end())
            if value:
                links.append(html.unescape(value[1] or value[2] or value[3] or ""))
                at = value.end()
                break
            name = _HREF.search(page, name.end(), end)
        tag = _LINK.search(page, at)
    return links


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def plain_text(page: str) -> str:
    """The text a reader sees, a line for each block, without empty lines."""
    page = re.sub(r"\s+", " ", _seen(page))
    last = page.rfind(">") + 1  # no tag ends after it
    text = _TAG.sub("", _BREAKS.sub("\n", page[:last])) + page[last:]
    lines = (" ".join(line.split()) for line in html.unescape(text).split("\n"))
    return "\n".join(line for line in lines if line)


def metadata(head: str, page: str) -> str:
    """Status, all headers in order, title and links of a response, as JSON."""
    status, *lines = head.splitlines() or [""]
    headers = [[name.strip(), value.strip()] for name, mark, value in (x.partition(":") for x in lines) if mark]
    title = _TITLE.search(page, 0, page.rfind(">") + 1)
    end = title and re.compile(r"(?i)</title\s*>").search(page, title.end())
    return json.dumps({"status": status, "headers": headers,
                       "title": html.unescape(page[title.end():end.start()]).strip() if end else None,
                       "links": _links(page)}, ensure_ascii=False)


def derive(responses: DataFrame) -> DataFrame:
    """Two records for each response (columns of ``RESPONSE``): its metadata and its
    conversion to plain text.

    Both name the response in ``refers_to`` and keep its URI, date and, in
    ``source_digest``, the digest of its payload; the metadata record also keeps the HTTP
    headers.  Record ids follow from the response's id, so a repeated run gives
    the same ones.  Other columns pass through.  Null fields count as empty, but a null
    URI or date stays null, and a response without an id gets records whose ids
    follow from its URI and payload.
    """
    names = [c.split()[0] for c in DERIVED.split(", ")]
    used = [c.split()[0] for c in RESPONSE.split(", ")]
    own = [c for c in responses.columns if c not in names and c not in used]
    schema = ", ".join([f"`{c}` {responses.schema[c].dataType.simpleString()}" for c in own] + [DERIVED])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, source = {c: [] for c in names}, []
            for i, (record, uri, date, head, payload) in enumerate(zip(*(batch.column(c) for c in used))):
                page, source_id = payload.as_py() or "", record.as_py()
                whole = digest(page.encode())
                for kind, media, block in (("metadata", "application/json", metadata(head.as_py() or "", page)),
                                           ("conversion", "text/plain", plain_text(page))):
                    data = block.encode()
                    name = uuid.uuid5(uuid.NAMESPACE_URL, f"{source_id or (uri.as_py(), whole)} {kind}")
                    for c, value in zip(names, (kind, f"<urn:uuid:{name}>", source_id, uri.as_py(), date.as_py(),
                                                media, whole, digest(data), len(data), block)):
                        rows[c].append(value)
                    source.append(i)
            taken = batch.select(own).take(pa.array(source, pa.int64())) if own else None
            columns = [pa.array(v, pa.int64() if c == "content_length" else pa.string()) for c, v in rows.items()]
            yield pa.RecordBatch.from_arrays([*(taken.columns if own else []), *columns], names=own + names)

    return responses.mapInArrow(run, schema)


def as_warc() -> Column:
    """A derived record in the text form of a WARC 1.1 file; null fields are left out."""
    fields = {"WARC-Type": "warc_type", "WARC-Record-ID": "record_id", "WARC-Refers-To": "refers_to",
              "WARC-Target-URI": "target_uri", "WARC-Date": "date", "WARC-Source-Payload-Digest": "source_digest",
              "WARC-Block-Digest": "block_digest", "Content-Type": "content_type", "Content-Length": "content_length"}
    return F.concat_ws("\r\n", F.lit("WARC/1.1"),
                       *[F.concat(F.lit(f"{name}: "), F.col(c).cast("string")) for name, c in fields.items()],
                       F.concat(F.lit("\r\n"), F.col("block")))


def write_warc(records: DataFrame, path: str) -> None:
    """Write derived records as WARC files, one for each partition."""
    records.select(as_warc().alias("record")).write.option("lineSep", "\r\n\r\n").text(path)
