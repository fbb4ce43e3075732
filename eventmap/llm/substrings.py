"""Removing long word sequences that occur earlier in the corpus."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventmap.llm.common import written
from eventmap.llm.hashing import WordHashes, sequences

# Words of an anchor: each window is filed under the least of its anchors.
ANCHOR = 5


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def _stretches(ids: np.ndarray, window: int) -> dict[str, np.ndarray]:
    """Neighbouring windows filed under one anchor: the first window's start, the
    number of windows, the anchor's hash and a hash of all words they cover."""
    anchors = sequences(ids, slice(None), ANCHOR)
    inside = np.lib.stride_tricks.sliding_window_view(anchors, window - ANCHOR + 1)
    least = inside.argmin(axis=1) + np.arange(len(inside))
    start = np.flatnonzero(np.diff(least, prepend=-1))
    count = np.diff(start, append=len(least))
    # Two windows overlap or touch in a stretch, so its first and last one hold all its words.
    whole = sequences(ids, start, window) * np.uint64(31) + sequences(ids, start + count - 1, window)
    return {"start": start, "count": count, "anchor": anchors[least[start]],
            "whole": (whole ^ (least[start] - start).astype("uint64")) * np.uint64(33) + count.astype("uint64")}


def _earlier(key: np.ndarray, doc: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Which entries have an equal key at an earlier place of the same batch."""
    order = np.lexsort((start, doc, key))
    k, d, s = key[order], doc[order], start[order]
    first = np.maximum.accumulate(np.where(np.diff(k, prepend=~k[:1]) != 0, np.arange(len(k)), 0))
    out = np.empty(len(key), bool)
    out[order] = (d != d[first]) | (s != s[first])
    return out


def _filed(docs: DataFrame, window: int) -> DataFrame:
    """All stretches of all documents, and whether an equal one is known to come earlier.
    Those known ones need no comparing, so a passage that many documents share
    sends one stretch a batch to its anchor."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            found, owners = [], []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = _words(text.as_py())
                if len(words) >= window:
                    found.append(_stretches(hashes.of(words), window))
                    owners.append(np.full(len(found[-1]["start"]), doc))
            if found:
                doc, start, count, anchor, whole = np.concatenate(owners), *(
                    np.concatenate([f[c] for f in found]) for c in ("start", "count", "anchor", "whole"))
                known = _earlier(whole, doc, start)
                anchor = np.where(known, whole ^ (start + doc).astype("uint64"), anchor)
                yield pa.RecordBatch.from_pydict({
                    "doc": doc, "start": start.astype("int32"), "count": count.astype("int32"),
                    "anchor": anchor.view("int64"), "whole": whole.view("int64"), "known": known})

    return docs.mapInArrow(run, "doc long, start int, count int, anchor long, whole long, known boolean")


def _suffixes(docs: DataFrame, window: int) -> DataFrame:
    """The suffixes that start in the open stretches (column 2) of each text.

    A suffix is cut after ``window`` words: 4 words as 32-bit hashes, most
    significant byte first, then a 128-bit hash of the whole.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            for doc, text, stretches in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                ids = hashes.of(_words(text.as_py()))
                starts = np.unique(np.concatenate([np.arange(s["start"], s["start"] + s["count"])
                                                   for s in stretches.as_py()]))
                rows = np.empty((len(starts), 8), ">u4")
                for i in range(4):
                    rows[:, i] = ids[starts + i] >> np.uint64(32)
                rows[:, 4:6] = sequences(ids, starts, window).astype(">u8").view(">u4").reshape(-1, 2)
                rows[:, 6:8] = sequences(~ids, starts, window).astype(">u8").view(">u4").reshape(-1, 2)
                data = pa.Array.from_buffers(pa.binary(32), len(starts), [None, pa.py_buffer(rows.tobytes())])
                yield pa.RecordBatch.from_arrays(
                    [data.cast(pa.binary()), pa.array(np.full(len(starts), doc)), pa.array(starts.astype("int32"))],
                    names=["suffix", "doc", "start"])

    return docs.mapInArrow(run, "suffix binary, doc long, start int")


def _repeats(sorted_suffixes: DataFrame) -> DataFrame:
    """All leaves but the earliest of each deep node of the suffix trees.

    In sorted order the leaves below a node follow each other, so a tree is read
    off leaf by leaf, whatever its size.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, first = None, None
        for batch in batches:
            later = []
            for suffix, *place in zip(*(c.to_pylist() for c in batch.columns)):
                if suffix != node:
                    node, first = suffix, place
                later.append(place != first)
            yield batch.select(["doc", "start"]).filter(pa.array(later, pa.bool_()))

    return sorted_suffixes.mapInArrow(run, "doc long, start int")


def repeated_windows(docs: DataFrame, key: str, text: str, window: int) -> DataFrame:
    """(doc, stretches): where windows start that occur earlier too, as (start, count).

    First, windows are filed under anchors of a few words.  A stretch of windows
    equal to an earlier one is settled there, and one whose anchor no other stretch has is
    unique.  The suffixes that start in the remaining stretches are dealt by
    range: the bounds, taken from a sample, are prefixes as long as it takes for
    groups of similar size.  Each group, sorted, is a suffix tree; its nodes
    ``window`` words deep are the repeated windows.
    """
    own = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text")).where("doc is not null")
    place = F.struct("doc", "start")
    equal = Window.partitionBy("anchor", "whole").orderBy("doc", "start")
    near = Window.partitionBy("anchor")
    filed = (_filed(own, window)
             .withColumn("open", F.min("whole").over(near) != F.max("whole").over(near))
             .withColumn("known", F.col("known") | (place != F.first(place).over(equal)))
             .where("known or open"))
    settled = written(filed.select("doc", "start", "count", "known"), "stretches")
    part = F.struct("start", "count")
    left = settled.where("not known").groupBy("doc").agg(F.collect_list(part).alias("stretches"))
    # Written, since dealing by range reads its input twice, first for the bounds.
    suffixes = written(_suffixes(own.join(written(left, "open"), "doc").select("doc", "text", "stretches"), window),
                       "suffixes")
    later = _repeats(suffixes.repartitionByRange("suffix").sortWithinPartitions("suffix", "doc", "start"))
    return (settled.where("known").select("doc", "start", "count")
            .union(later.select("doc", "start", F.lit(1).alias("count")))
            .groupBy("doc").agg(F.collect_list(part).alias("stretches")))


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = 20,
                   digests_only: bool = False) -> DataFrame:
    """Drop each word that lies in a run of ``window`` words which also starts earlier:
    in a document with a smaller key, or before it in the same one.

    Replaces ``text`` by the kept words, joined by a space, and adds ``n_words`` (before),
    ``n_removed`` and ``kept_sha256``; with ``digests_only`` the text is left out.
    ``key`` is an integer column.  Rows with equal keys are one document; rows
    without a key keep all words and take none from others.  Null texts have no words.
    """
    found = written(repeated_windows(docs, key, text, window), "repeats").withColumnsRenamed(
        {"doc": "__doc", "stretches": "__stretches"})
    added = {"n_words": "long", "n_removed": "long", "kept_sha256": "string"}
    own = [c for c in docs.columns if c not in added and c != text]
    texts = {} if digests_only else {text: "string"}
    schema = ", ".join([f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in own]
                       + [f"`{c}` {kind}" for c, kind in (texts | added).items()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, sizes, removed = [], [], []
            for value, stretches in zip(batch.column(text), batch.column("__stretches")):
                words = _words(value.as_py())
                edges = np.zeros(len(words) + 1, "int64")
                for s in stretches.as_py() or ():
                    edges[s["start"]] += 1
                    edges[s["start"] + s["count"] + window - 1] -= 1
                keep = np.cumsum(edges)[:-1] == 0
                kept.append(b" ".join([w for w, k in zip(words, keep.tolist()) if k]))
                sizes.append(len(words))
                removed.append(len(words) - int(keep.sum()))
            digests = [hashlib.sha256(k).hexdigest() for k in kept]
            texts_now = [] if digests_only else [pa.array(kept, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in own] + texts_now
                + [pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(digests, pa.string())],
                names=own + list(texts) + list(added))

    both = docs.join(found, docs[key] == found["__doc"], "left")
    return both.select(*[docs[c] for c in dict.fromkeys([*own, text])], "__stretches").mapInArrow(run, schema)
