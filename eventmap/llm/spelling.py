"""Groups of spelling variants among the words of a corpus.

Words lie in a space of letter counts.  One edit moves a word there by one letter
up (inserted), one down (deleted) or both (replaced), an L1 distance of at most two.
K-d trees find the words within that reach; comparing letters in order then tells
the true neighbours.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmap.llm.common import written

DIMENSIONS = 32  # letters of equal code point modulo 32 share one, which only shortens distances
MOST = 127


def letters(words: list[str]) -> np.ndarray:
    """The code points of words of equal length, one row a word."""
    return np.frombuffer("".join(words).encode("utf-32-le"), "<u4").reshape(len(words), -1)


def letter_counts(codes: np.ndarray) -> np.ndarray:
    """One column of letter counts for each word."""
    cells = codes % DIMENSIONS * len(codes) + np.arange(len(codes))[:, None]
    counts = np.bincount(cells.ravel(), minlength=DIMENSIONS * len(codes))
    return np.minimum(counts, MOST).astype("int8").reshape(DIMENSIONS, len(codes))


class Node(NamedTuple):
    low: np.ndarray
    high: np.ndarray
    parts: tuple[Node, ...]
    members: np.ndarray


def grow(points: np.ndarray, members: np.ndarray, size: int,
         region: tuple[np.ndarray, np.ndarray] | None = None) -> Node:
    """A k-d tree with leaves of up to ``size`` points (more where they are equal).

    Boxes fit the points tightly, or, given a ``region``, divide all of it.
    """
    own = points[:, members]
    low, high = region or (own.min(1, keepdims=True), own.max(1, keepdims=True))
    spread = own.max(1) - own.min(1) if len(members) > size else np.zeros(1)
    if not spread.any():
        return Node(low, high, (), members)
    axis = int(np.lexsort((own.var(1), spread > 0))[-1])
    at = min(int(np.median(own[axis])), int(own[axis].max()) - 1)
    left, right = (None, None) if region is None else ((low, high.copy()), (low.copy(), high))
    if region is not None:
        left[1][axis], right[0][axis] = at, at + 1
    below = own[axis] <= at
    return Node(low, high, (grow(points, members[below], size, left), grow(points, members[~below], size, right)),
                members[:0])


def reach(tree: Node, queries: np.ndarray, up: int, down: int) -> Iterator[tuple[Node, np.ndarray]]:
    """The leaves that queries reach by adding ``up`` and taking away ``down`` letters, and those queries."""
    todo = [(tree, np.arange(queries.shape[1]))]
    while todo:
        node, some = todo.pop()
        own = queries[:, some]
        missing = np.maximum(node.low - own, 0).sum(0, dtype="int16")
        extra = np.maximum(own - node.high, 0).sum(0, dtype="int16")
        some = some[(missing <= up) & (extra <= down)]
        if len(some) and node.parts:
            todo += [(part, some) for part in node.parts]
        elif len(some):
            yield node, some


def one_edit(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Which rows differ by exactly one replaced letter, or by one more letter in ``long``."""
    if short.shape[1] == long.shape[1]:
        return (short != long).sum(1) == 1
    start = np.logical_and.accumulate(short == long[:, :-1], axis=1).sum(1)
    end = np.logical_and.accumulate((short == long[:, 1:])[:, ::-1], axis=1).sum(1)
    return start + end >= short.shape[1]


def neighbours(queries: np.ndarray, points: np.ndarray, leaf: int = 24,
               at_once: int = 1 << 12) -> tuple[np.ndarray, np.ndarray]:
    """Each query and point (rows of letters) that are one edit apart.

    Points are as long as the queries, or one letter longer.
    """
    found = [np.zeros((2, 0), int)]
    if len(queries) and len(points):
        up, down = 1, int(queries.shape[1] == points.shape[1])
        wanted, counts = letter_counts(queries), letter_counts(points)
        for node, some in reach(grow(counts, np.arange(len(points)), leaf), wanted, up, down):
            for members in np.split(node.members, range(at_once, len(node.members), at_once)):
                step = max(1, at_once * leaf // len(members))
                for part in np.split(some, range(step, len(some), step)):
                    change = counts[:, None, members] - wanted[:, part, None]
                    q, p = np.nonzero((np.abs(change).sum(0, dtype="int16") <= up + down))
                    q, p = part[q], members[p]
                    rows = max(1, (1 << 22) // queries.shape[1])
                    for i in range(0, len(q), rows):
                        a, b = q[i:i + rows], p[i:i + rows]
                        true = one_edit(queries[a], points[b])
                        found.append(np.array([a[true], b[true]]))
    return tuple(np.concatenate(found, axis=1))


def variants(occurrences: DataFrame, word: str = "word", min_length: int = 7, min_count: int = 2, ratio: int = 10,
             block_words: int = 60_000, sample: int = 200_000) -> DataFrame:
    """Name the usual form of each rare spelling.

    Words of ``min_length`` code points and ``min_count`` rows count.  Two are near if one
    inserted, deleted or replaced code point makes them equal.  A word's form is its near
    word with most rows (ties: the first in code-point order), if that has at least
    ``ratio`` times as many.  Returns for each word: ``word``; ``form``, or null; ``root``, where
    following forms ends (the word itself without a form); ``n``, its rows; ``n_near``, its
    near words; and ``form_n``, the form's rows, or null.  Nulls and other columns are ignored.

    The words of each length are dealt into regions of about ``block_words`` by a k-d
    tree over a random sample of about ``sample`` words; this decides only where words
    meet, and every word is searched in all regions it can reach.  A region that is larger all the same
    (many words of the same letters) is cut into parts, and all parts meet.
    """
    if ratio < 2:
        raise ValueError("ratio must be 2 or more, so that forms lead to ever more frequent words")
    words = written(occurrences.select(F.col(word).alias("word")).where(F.length("word") >= min_length)
                    .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count), "words")
    near = _near(words, block_words, sample).groupBy("word").agg(
        F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("order"), "form")).alias("best"))
    is_form = -F.col("best.order") >= ratio * F.col("n")
    found = written(words.join(near, "word", "left").select(
        "word", F.when(is_form, F.col("best.form")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, -F.col("best.order")).alias("form_n")), "forms")
    return found.join(_roots(found, ratio), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(found: DataFrame, ratio: int) -> DataFrame:
    """Where forms lead, by steps of doubling length; each form has ``ratio`` times the rows of its word."""
    most = found.agg(F.max("n")).first()[0] or 1
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(1 + math.log(most, ratio)))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = written(roots.join(further, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root")), "roots")
    return roots


def _near(words: DataFrame, block_words: int, sample: int) -> DataFrame:
    """For each word and group of others it met: how many are near, and the most frequent of those."""
    share = min(1.0, sample / max(1, words.count()))
    by_length: dict[int, list[str]] = {}
    for w in words.select("word").sample(share, seed=1).toArrow()["word"].to_pylist():
        by_length.setdefault(len(w), []).append(w)
    everywhere = tuple(np.full((DIMENSIONS, 1), n, "int8") for n in (0, MOST))
    trees = {length: grow(letter_counts(letters(some)), np.arange(len(some)),
                          max(1, int(share * min(block_words, (1 << 23) // length))), everywhere)
             for length, some in by_length.items()}
    shared = words.sparkSession.sparkContext.broadcast(trees)

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            of_length: dict[int, list[int]] = {}
            texts = batch["word"].to_pylist()
            for i, w in enumerate(texts):
                of_length.setdefault(len(w), []).append(i)
            for length, rows in of_length.items():
                rows = np.array(rows)
                counts = letter_counts(letters([texts[i] for i in rows]))
                # Each word is a point of its own region, and a query to all within one edit.
                for queries, region, up, down in ((False, length, 0, 0), (True, length, 1, 1), (True, length + 1, 1, 0)):
                    tree = shared.value.get(region)
                    for leaf, some in reach(tree, counts, up, down) if tree else [(None, np.arange(len(rows)))]:
                        place = int(leaf.members[0]) if leaf else 0
                        some = batch.take(pa.array(rows[some]))
                        yield pa.RecordBatch.from_arrays(
                            [*some.columns, *(pa.array(np.full(len(some), v)) for v in (region, place, queries))],
                            ["word", "n", "length", "leaf", "query"])

    rows = written(words.mapInArrow(dealt, "word string, n long, length long, leaf long, query boolean"), "regions")
    limit = F.greatest(F.lit(1), F.least(F.lit(2 * block_words), F.floor(F.lit(1 << 24) / F.col("length"))))
    sizes = rows.groupBy("length", "leaf").agg(
        F.ceil(F.count_if("query") / limit).alias("query_parts"),
        F.ceil(F.count_if(~F.col("query")) / limit).alias("point_parts")).where("point_parts > 0")

    def parts(total: str, own: Column) -> Column:
        """A row's own part by its hash, and every part of the other side."""
        every = F.sequence(F.lit(0).cast("long"), F.greatest(F.col(total), F.lit(1)) - 1)
        return F.explode(F.when(own, F.array(F.pmod(F.xxhash64("word"), F.col(total)))).otherwise(every))

    met = (rows.join(sizes, ["length", "leaf"])
           .withColumn("query_part", parts("query_parts", F.col("query")))
           .withColumn("point_part", parts("point_parts", ~F.col("query")))
           .select("word", "n", "query", "length", "leaf", "query_part", "point_part"))
    return met.groupBy("length", "leaf", "query_part", "point_part").applyInArrow(
        _meet, "word string, n_near long, form string, form_n long")


def _meet(rows: pa.Table) -> pa.Table:
    """The near words among the queries and points of one region."""
    length = rows["length"][0].as_py()
    words, n, query = (rows[c].to_pylist() for c in ("word", "n", "query"))
    order = sorted(range(len(words)), key=lambda i: (-n[i], words[i]))
    sides = {(q, size): [i for i in order if query[i] == q and len(words[i]) == size]
             for q, size in ((False, length), (True, length), (True, length - 1))}
    rank = np.empty(len(words), int)
    rank[order] = np.arange(len(words))
    points = sides[False, length]
    count, best = np.zeros(len(words), int), np.full(len(words), len(words))
    for size in (length, length - 1):
        queries = sides[True, size]
        if queries and points:
            q, p = neighbours(letters([words[i] for i in queries]), letters([words[i] for i in points]))
            q, p = np.array(queries)[q], np.array(points)[p]
            for one, other in ((q, p), (p, q)) if size < length else ((q, p),):
                count += np.bincount(one, minlength=len(words))
                np.minimum.at(best, one, rank[other])
    met = np.flatnonzero(count)
    forms = [order[r] for r in best[met]]
    return pa.table({"word": rows["word"].take(pa.array(met)), "n_near": pa.array(count[met], pa.int64()),
                     "form": pa.array([words[i] for i in forms], pa.string()),
                     "form_n": pa.array([n[i] for i in forms], pa.int64())})
