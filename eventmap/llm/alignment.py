"""Links between the tokens that two tokenizers make of the same text.

Which bytes a token covers is a sparse matrix of tokens by bytes.  The product of
one tokenizer's matrix with the transposed other one holds the bytes that each
pair of tokens shares: the overlap links.  Bytes where tokens of both end cut a
text into groups; products with the matrix of bytes by groups give each token's
group, and the product of those two the links between tokens of one group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from eventmap.llm.common import written
from eventmap.llm.segments import Memo, byte_bpe, byte_level_tokens, cut, groups, pieces, shared


class Csr(NamedTuple):
    """A sparse matrix by rows: row i has the entries ``starts[i]`` to before ``starts[i + 1]``."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    @staticmethod
    def runs(sizes: np.ndarray) -> Csr:
        """Each row holds a one for each of its ``sizes[i]`` columns, which follow those of the row before."""
        starts = np.append(0, np.cumsum(sizes, dtype="int64"))
        return Csr(starts, np.arange(starts[-1]), np.ones(starts[-1], "int64"), int(starts[-1]))

    @property
    def rows(self) -> np.ndarray:
        """The row of each entry."""
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))

    def transposed(self) -> Csr:
        order = np.argsort(self.columns, kind="stable")
        starts = np.append(0, np.cumsum(np.bincount(self.columns, minlength=self.width)))
        return Csr(starts, self.rows[order], self.values[order], len(self.starts) - 1)

    def times(self, other: Csr) -> Csr:
        """The product by Gustavson's method: row i is the sum of the other matrix's
        rows that its entries name, each times the entry's value."""
        first, sizes = other.starts[self.columns], np.diff(other.starts)[self.columns]
        ends = np.cumsum(sizes)
        entries = np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - ends + sizes, sizes)
        keys = np.repeat(self.rows, sizes) * other.width + other.columns[entries]
        values = np.repeat(self.values, sizes) * other.values[entries]
        if (keys[1:] < keys[:-1]).any():
            order = np.argsort(keys, kind="stable")
            keys, values = keys[order], values[order]
        new = np.flatnonzero(np.diff(keys, prepend=-1))
        rows, columns = np.divmod(keys[new], max(1, other.width))
        starts = np.append(0, np.cumsum(np.bincount(rows, minlength=len(self.starts) - 1)))
        return Csr(starts, columns, np.add.reduceat(values, new) if len(new) else values, other.width)


class Links(NamedTuple):
    """Tokens a and b of the same bytes: ``overlaps`` holds the bytes that two tokens
    share, ``together`` marks those of its entries whose tokens end together, and
    ``a_groups`` and ``b_groups`` hold the bytes of each token in each group."""

    overlaps: Csr
    together: np.ndarray
    a_groups: Csr
    b_groups: Csr

    def in_groups(self) -> Csr:
        """The links between tokens of one group (a group of m and n tokens has m * n)."""
        return self.a_groups.times(self.b_groups.transposed())


def link(a_sizes: np.ndarray, b_sizes: np.ndarray) -> Links:
    """Link two token sequences over the same bytes, given the tokens' sizes."""
    a, b = Csr.runs(a_sizes), Csr.runs(b_sizes)
    overlaps = a.times(b.transposed())
    ends = a.starts[1:][overlaps.rows]
    together = ends == b.starts[1:][overlaps.columns]
    byte_groups = Csr.runs(np.diff(ends[together], prepend=0)).transposed()
    return Links(overlaps, together, a.times(byte_groups), b.times(byte_groups))


class Aligned(NamedTuple):
    """A segment: its token and group counts, its groups as text, and its links
    between tokens that end together, as 64-bit integers ``a << 32 | b`` of their ids."""

    n_a: int
    n_b: int
    n_groups: int
    text: bytes
    links: bytes


class Aligner:
    """Aligns segments of texts; each starts with a space."""

    def __init__(self, bpe: str, model: bytes):
        self.encode_a, self.a_bytes = byte_bpe(bpe, 100_000), byte_level_tokens(bpe)
        self.encode_b, self.b_bytes = pieces(model)
        self.sizes = [np.array(list(map(len, tokens))) for tokens in (self.a_bytes, self.b_bytes)]
        # Each id's text within a group and at its end, first those of a and then those of b.
        self.names = [b"%d%c" % (i, end) for tokens, ends in ((self.a_bytes, b",|"), (self.b_bytes, b",;"))
                      for i in range(len(tokens)) for end in ends]
        self.name_sizes = np.array(list(map(len, self.names)))

    def __call__(self, segments: list[str]) -> list[Aligned | None]:
        """None for a segment that the tokens of one side don't spell."""
        spelled, *tokens = self.spelled(segments)
        aligned = self._aligned(*tokens)
        return [next(aligned) if fits else None for fits in spelled]

    def spelled(self, segments: list[str]) -> tuple[list[bool], np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Whether the tokens of both sides spell each segment, and for those that do: the
        joined ids of a, how many each segment has, and the same of b."""
        texts = list(map(str.encode, segments))
        a_ids, b_ids = list(self.encode_a(segments)), self.encode_b(segments)
        sides = [(np.frombuffer(b"".join(a_ids), "<u4").astype("int64"), np.array([len(i) // 4 for i in a_ids], "int64")),
                 (np.fromiter(chain.from_iterable(b_ids), "int64"), np.array(list(map(len, b_ids)), "int64"))]
        fits = [True] * len(texts)
        for (ids, counts), sizes, tokens in zip(sides, self.sizes, (self.a_bytes, self.b_bytes)):
            found = _slices(b"".join(map(tokens.__getitem__, ids.tolist())), _sums(sizes[ids], counts))
            fits = [same and text == part for same, text, part in zip(fits, texts, found)]
        kept = np.array(fits, bool)
        return fits, *(part for ids, counts in sides for part in (ids[np.repeat(kept, counts)], counts[kept]))

    def _aligned(self, a: np.ndarray, n_a: np.ndarray, b: np.ndarray, n_b: np.ndarray) -> Iterator[Aligned]:
        found = link(self.sizes[0][a], self.sizes[1][b])
        a_group, b_group = found.a_groups.columns, found.b_groups.columns
        a_linked = found.overlaps.rows[found.together]
        links = a[a_linked] << 32 | b[found.overlaps.columns[found.together]]
        # The tokens in the order of the text: a group's a tokens, then its b tokens.
        names = np.empty(len(a) + len(b), "int64")
        names[np.arange(len(a)) + np.searchsorted(b_group, a_group)] = 2 * a + (np.diff(a_group, append=-1) != 0)
        names[np.arange(len(b)) + np.searchsorted(a_group, b_group, "right")] = (
            2 * (len(self.a_bytes) + b) + (np.diff(b_group, append=-1) != 0))
        a_ends = np.cumsum(n_a)
        n_groups = np.diff(a_group[a_ends - 1] + 1, prepend=0)
        n_links = np.diff(np.searchsorted(a_linked, a_ends), prepend=0)
        texts = _slices(b"".join(map(self.names.__getitem__, names.tolist())), _sums(self.name_sizes[names], n_a + n_b))
        return map(Aligned, n_a.tolist(), n_b.tolist(), n_groups.tolist(), texts, _slices(links.tobytes(), 8 * n_links))


def _slices(joined: bytes, sizes: np.ndarray) -> Iterator[bytes]:
    """The parts of the given sizes."""
    ends = np.cumsum(sizes)
    return map(joined.__getitem__, map(slice, (ends - sizes).tolist(), ends.tolist()))


def _known_segments(bpe: str, model: bytes) -> Memo:
    return Memo(Aligner(bpe, model), remembered=100_000)


class Block:
    """Documents of one task that are counted together, with each distinct segment stored once."""

    def __init__(self):
        self.index: dict[str, int] = {}
        self.texts: dict[str, bytes] = {}
        self.segments: list[Aligned] = []
        self.ids, self.digests, self.places, self.size = [], [], [], 0

    def add(self, key: object, segments: list[str], known: Memo) -> None:
        for s in set(segments).difference(self.index):
            aligned = known[s]
            if aligned is None:
                segments = []
                break
            self.index[s] = len(self.index)
            self.texts[s] = aligned.text
            self.segments.append(aligned)
        self.ids.append(key)
        text = b"".join(map(self.texts.__getitem__, segments))[:-1]
        self.digests.append(hashlib.sha256(text).hexdigest() if segments else "")
        self.places.append(np.fromiter(map(self.index.__getitem__, segments), "<u4", len(segments)))
        self.size += len(segments)

    def row(self, number: int, id_type: pa.DataType) -> pa.RecordBatch:
        places = np.concatenate(self.places)
        sizes = np.array([len(p) for p in self.places], "<i8")
        n_a, n_b, n_groups, _, links = zip(*self.segments) if self.segments else [()] * 5
        widths = np.array(list(map(len, links)), "<i8") // 8
        pairs, which = np.unique(np.frombuffer(b"".join(links), "int64"), return_inverse=True)
        uses = np.repeat(np.bincount(places, minlength=len(widths)), widths)
        counts = np.bincount(which, uses, len(pairs)).astype("int64")
        per_segment = {"n_a": n_a, "n_b": n_b, "n_groups": n_groups, "n_links": widths}
        columns = {"block": pa.array([number], pa.int64()), "id": _one(pa.array(self.ids, id_type)),
                   "groups_sha256": _one(pa.array(self.digests, pa.string()))}
        columns |= {name: _one(pa.array(_sums(np.array(values, "int64")[places], sizes)))
                    for name, values in per_segment.items()}
        columns |= {"pairs": _one(pa.StructArray.from_arrays([pa.array(pairs >> 32), pa.array(pairs & 0xFFFFFFFF),
                                                              pa.array(counts)], ["a", "b", "n"]))}
        columns |= {name: pa.array([values.tobytes()]) for name, values in
                    {"places": places, "sizes": sizes, "links": which.astype("<u4"), "widths": widths}.items()}
        return pa.RecordBatch.from_pydict(columns)


def _one(values: pa.Array) -> pa.ListArray:
    """All values as the list of one row."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The sums of runs of the given sizes."""
    totals, ends = np.append(0, np.cumsum(values)), np.cumsum(sizes)
    return totals[ends] - totals[ends - sizes]


def align(docs: DataFrame, bpe: str, model: bytes, text: str = "text") -> DataFrame:
    """Add the links between the tokens of each text.

    The sides are those of ``link_support``.  Adds ``a_ids`` and ``b_ids``; ``overlaps``, the
    positions (from 0) of each two tokens that share bytes, and how many; and
    ``in_groups``, the positions of each two tokens between the same common ends.
    Without tokens (see ``link_support``) all four are empty.
    """
    files = docs.sparkSession.sparkContext.broadcast((bpe, model))
    added = {"a_ids": "array<int>", "b_ids": "array<int>", "overlaps": "array<struct<a: int, b: int, bytes: int>>",
             "in_groups": "array<struct<a: int, b: int>>"}
    kept = [c for c in docs.columns if c not in added]
    schema = T.StructType([docs.schema[c] for c in kept] + [
        T.StructField(c, T.DataType.fromDDL(kind)) for c, kind in added.items()])

    def entries(found: Csr, *names: str) -> list[dict]:
        return [dict(zip(names, entry)) for entry in
                zip(found.rows.tolist(), found.columns.tolist(), found.values.tolist())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = shared(Aligner, *files.value)
        for batch in batches:
            rows = []
            for value in batch.column(text):
                _, a, _, b, _ = aligner.spelled([" " + value.as_py()] if value.as_py() else [])
                found = link(aligner.sizes[0][a], aligner.sizes[1][b])
                rows.append({"a_ids": a.tolist(), "b_ids": b.tolist(), "overlaps": entries(found.overlaps, "a", "b", "bytes"),
                             "in_groups": entries(found.in_groups(), "a", "b")})
            new = pa.RecordBatch.from_pylist(rows, pa.schema([(c, to_arrow_type(schema[c].dataType)) for c in added]))
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in kept] + new.columns, names=schema.names)

    return docs.mapInArrow(run, schema)


PER_DOCUMENT = ["n_a", "n_b", "n_groups", "n_links"]


def link_support(docs: DataFrame, bpe: str, model: bytes, id_column: str = "doc_id", text: str = "text",
                 block_segments: int = 1 << 17) -> DataFrame:
    """How each text's tokens align, and how well the whole corpus supports its links.

    Side a is a byte-level ``tokenizers`` file (``bpe``, its JSON text) applied to a
    space and the text; side b a ``sentencepiece`` model (its bytes), which adds that
    space itself.  Two tokens are linked if they end at the same byte.  Returns for each row:
    the id; ``n_a``, ``n_b``, ``n_groups`` and ``n_links``; ``n_best``, the links that no
    other a token has more often with the same b token anywhere in the table;
    ``count_sum``, over its links, how often their two ids are linked in the table;
    and ``groups_sha256``, the digest of the groups as text (``a1,a2|b1;a3|b2,b3``).

    Tasks count the links of about ``block_segments`` words at once, so what is
    shuffled are the distinct pairs of a block, not the links.  A block is one row of
    about a megabyte, and Parquet holds at least 100 rows in memory before it writes
    them, so much larger blocks exhaust an executor.  A null or empty text,
    or one that either side can't spell, has zeros and an empty digest.  Repeated rows
    count each time.  Other columns are not returned.
    """
    files = docs.sparkSession.sparkContext.broadcast((bpe, model))
    id_type = docs.schema[id_column].dataType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared(_known_segments, *files.value)
        number, block, task = 0, Block(), TaskContext.get().partitionId() << 32
        for batch in batches:
            keys = iter(batch.column(0).to_pylist())
            for group in groups(value.as_py() or "" for value in batch.column(1)):
                cuts = [cut(" " + value) if value else [] for value in group]
                known.add(set().union(*cuts))
                for segments in cuts:
                    block.add(next(keys), segments, known)
                    if block.size >= block_segments:
                        yield block.row(task + number, to_arrow_type(id_type))
                        number, block = number + 1, Block()
        if block.ids:
            yield block.row(task + number, to_arrow_type(id_type))

    longs = ", ".join(f"{name} array<long>" for name in PER_DOCUMENT)
    blocks = written(docs.select(id_column, text).mapInArrow(
        run, f"block long, id array<{id_type.simpleString()}>, groups_sha256 array<string>, {longs}, "
             "pairs array<struct<a: long, b: long, n: long>>, places binary, sizes binary, links binary, widths binary"),
        "aligned-blocks")

    pairs = blocks.select(F.col("block").alias("of_block"), F.posexplode("pairs").alias("place", "pair")).select(
        "of_block", "place", "pair.*")
    totals = written(pairs.groupBy("a", "b").agg(F.sum("n").alias("total")), "linked-ids")
    best = totals.groupBy("b").agg(F.max("total").alias("best"))
    support = pairs.join(totals.join(best, "b"), ["a", "b"]).select(
        "of_block", "place", "total", (F.col("total") == F.col("best")).alias("best"))

    def counted(block: pa.Table, pairs: pa.Table) -> pa.Table:
        places, links, sizes, widths = (np.frombuffer(block[c][0].as_py(), kind) for c, kind in
                                        (("places", "<u4"), ("links", "<u4"), ("sizes", "<i8"), ("widths", "<i8")))
        order = np.argsort(pairs["place"].to_numpy())
        sums = [_sums(_sums(pairs[c].to_numpy().astype("int64")[order][links], widths)[places], sizes)
                for c in ("best", "total")]
        same = [block[c].combine_chunks().flatten() for c in ("id", *PER_DOCUMENT)]
        return pa.table([*same, *map(pa.array, sums), block["groups_sha256"].combine_chunks().flatten()],
                        names=schema.names)

    schema = T.StructType([T.StructField(id_column, id_type)]
                          + [T.StructField(c, T.LongType()) for c in (*PER_DOCUMENT, "n_best", "count_sum")]
                          + [T.StructField("groups_sha256", T.StringType())])
    return blocks.drop("pairs").groupBy("block").cogroup(support.groupBy("of_block")).applyInArrow(counted, schema)
