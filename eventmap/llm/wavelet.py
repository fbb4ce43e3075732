"""Token ids in compressed files that can be searched without unpacking them.

A file holds one shard of whole documents as a wavelet matrix: one plane of bits
for each binary digit of the ids, highest digit first.  Below each plane the ids
are dealt again, those with a 0 before those with a 1, each in their old order.
So equal ids end up side by side, and counting the bits before a position (rank)
or finding the n-th bit of a kind (select) leads down from a place in the text to
its id, and back up from an id to its places.  Planes are compressed in blocks,
with the count of ones before each block, so a lookup reads one block a plane.

File format: the blocks (zstd) of each plane in turn; the documents as an Arrow
stream (``id``, ``n_tokens``); ``offsets`` and then ``ones``, both (planes, blocks + 1)
little-endian 64-bit integers; and a tail of five such integers: number of ids,
planes, bytes of the documents, bits in a block, and the format's mark.
"""

from __future__ import annotations

import functools
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from eventmap.llm.common import written
from eventmap.llm.segments import Encoder, byte_bpe, groups, shared

BLOCK_BITS = 1 << 16
MARK = 0x3158_5254_4D56_4157
TAIL = struct.Struct("<5Q")


def pack(ids: np.ndarray, documents: pa.RecordBatch) -> Iterator[bytes]:
    """The parts of a file that holds ``ids``, the joined ids of ``documents``."""
    planes = max(1, int(ids.max(initial=0)).bit_length())
    ids = ids.astype("uint16" if planes <= 16 else "uint32")
    blocks = -(-len(ids) // BLOCK_BITS)
    offsets, ones = np.zeros((2, planes, blocks + 1), "<i8")
    compress, at = zstandard.ZstdCompressor(level=1).compress, 0
    for plane in range(planes):
        bits = (ids >> (planes - 1 - plane)) & 1 == 1
        offsets[plane, 0] = at
        for block in range(blocks):
            part = bits[block * BLOCK_BITS:(block + 1) * BLOCK_BITS]
            data = compress(np.packbits(part).tobytes())
            yield data
            at += len(data)
            offsets[plane, block + 1] = at
            ones[plane, block + 1] = ones[plane, block] + np.count_nonzero(part)
        ids = np.concatenate((ids[~bits], ids[bits]))
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, documents.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_batch(documents)
    index = sink.getvalue().to_pybytes()
    yield index
    yield offsets.tobytes()
    yield ones.tobytes()
    yield TAIL.pack(len(ids), planes, len(index), BLOCK_BITS, MARK)


class TokenFile:
    """Looks up ids, counts and places in one file, reading only the blocks it needs."""

    def __init__(self, source: pa.NativeFile):
        self.source = source
        size = source.size()
        self.n, self.planes, index, self.block_bits, mark = TAIL.unpack(self._read(size - TAIL.size, TAIL.size))
        if mark != MARK:
            raise ValueError("not a token file")
        blocks = -(-self.n // self.block_bits)
        tables = 16 * self.planes * (blocks + 1)
        start = size - TAIL.size - tables - index
        rest = self._read(start, index + tables)
        with pa.ipc.open_stream(rest[:index]) as stream:
            self.documents = stream.read_all()
        self.offsets, self.ones = np.frombuffer(rest[index:], "<i8").reshape(2, self.planes, blocks + 1)
        self.starts = np.minimum(np.arange(blocks + 1) * self.block_bits, self.n)
        self._bits = functools.lru_cache(maxsize=4 * self.planes)(self._unpacked)

    def _read(self, start: int, size: int) -> bytes:
        self.source.seek(start)
        return self.source.read(size)

    def _unpacked(self, plane: int, block: int) -> np.ndarray:
        first, last = self.offsets[plane, block:block + 2]
        data = zstandard.ZstdDecompressor().decompress(self._read(int(first), int(last - first)))
        return np.unpackbits(np.frombuffer(data, "uint8"), count=int(self.starts[block + 1] - self.starts[block]))

    def _rank(self, plane: int, at: np.ndarray) -> np.ndarray:
        """The ones before each position."""
        block, rest = np.divmod(at, self.block_bits)
        out = self.ones[plane, block]
        for b in np.unique(block[rest > 0]):
            here = (block == b) & (rest > 0)
            out[here] += np.cumsum(self._bits(plane, int(b)), dtype="int64")[rest[here] - 1]
        return out

    def _select(self, plane: int, bit: int, nth: np.ndarray) -> np.ndarray:
        """The positions of the given occurrences (from 0) of a bit."""
        before = self.ones[plane] if bit else self.starts - self.ones[plane]
        block = np.searchsorted(before, nth, "right") - 1
        out = np.empty(len(nth), "int64")
        for b in np.unique(block):
            here = block == b
            places = np.flatnonzero(self._bits(plane, int(b)) == bit)
            out[here] = self.starts[b] + places[nth[here] - before[b]]
        return out

    def tokens(self, at: np.ndarray) -> np.ndarray:
        """The ids at any positions."""
        at, out = np.asarray(at, "int64"), np.zeros(len(at), "uint32")
        for plane in range(self.planes):
            ones = self._rank(plane, at)
            bit = self._rank(plane, at + 1) - ones
            at = np.where(bit == 1, self.n - self.ones[plane, -1] + ones, at - ones)
            out = out << 1 | bit.astype("uint32")
        return out

    def _range(self, token: int, start: int, stop: int) -> np.ndarray:
        """Where the occurrences of an id from ``start`` to ``stop`` lie below the last plane."""
        span = np.array([start, stop], "int64")
        for plane in range(self.planes):
            ones = self._rank(plane, span)
            bit = token >> (self.planes - 1 - plane) & 1
            span = self.n - self.ones[plane, -1] + ones if bit else span - ones
        return span

    def count(self, token: int, start: int = 0, stop: int | None = None) -> int:
        """How often an id occurs from ``start`` to before ``stop``."""
        if token < 0 or token >> self.planes:
            return 0
        first, last = self._range(token, start, self.n if stop is None else stop)
        return int(last - first)

    def places(self, token: int, first: int = 0, last: int | None = None) -> np.ndarray:
        """The positions of an id, in order: all, or its occurrences ``first`` to before ``last``."""
        low = self._range(token, 0, 0)[0] if self.count(token) else 0
        at = low + np.arange(self.count(token))[first:last]
        for plane in reversed(range(self.planes)):
            bit = token >> (self.planes - 1 - plane) & 1
            at = self._select(plane, bit, at - (self.n - self.ones[plane, -1]) * bit)
        return at

    def all_tokens(self) -> np.ndarray:
        """All ids, by undoing the dealing of each plane, lowest digit first."""
        ids = np.zeros(self.n, "uint16" if self.planes <= 16 else "uint32")
        for plane in reversed(range(self.planes)):
            parts = [self._unpacked(plane, b) for b in range(len(self.starts) - 1)]
            bits = np.concatenate(parts).view(bool) if parts else np.zeros(0, bool)
            zeros, dealt = self.n - int(self.ones[plane, -1]), ids
            ids = np.empty_like(dealt)
            ids[~bits] = dealt[:zeros]
            ids[bits] = dealt[zeros:] | ids.dtype.type(1 << (self.planes - 1 - plane))
        return ids


def _located(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path as Spark writes it."""
    scheme, colon, rest = path.partition(":")
    if not colon or scheme == "file":
        return fs.LocalFileSystem(), "/" + (rest or path).lstrip("/")
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def _encoder(tokenizer: str) -> Encoder:
    return Encoder(byte_bpe(tokenizer))


def write(docs: DataFrame, tokenizer: str, folder: str, id_column: str = "doc_id", text: str = "text",
          end: int = 2, shard_tokens: int = 1 << 24) -> DataFrame:
    """Encode all texts and write their ids, in ascending order of ``id_column``.

    ``tokenizer`` is the JSON text of a ``tokenizers`` file, and ``end`` an id that
    follows each document.  A file holds whole documents and is closed when it
    has ``shard_tokens`` ids, so memory stays bounded however rows are dealt.
    Returns the shards: ``shard`` (their order), ``file``, ``documents``, ``tokens`` and
    ``start``, the number of ids in the shards before.  ``read``, ``count_tokens`` and
    ``find_tokens`` take this table.  Only listed files count: a task that was lost
    and repeated leaves a file that no row names.

    A null or empty text is written as its end id.  Null ids come first; rows
    with equal ids are ordered by a hash of their text.  Other columns are not written.
    An empty table gives no shards.
    """
    source = docs.sparkSession.sparkContext.broadcast(tokenizer)
    id_type = to_arrow_type(docs.schema[id_column].dataType)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = shared(_encoder, source.value)
        last = np.array([end], "<u4").tobytes()
        task, number, keys, texts, size = TaskContext.get(), 0, [], [], 0

        def shard() -> pa.RecordBatch:
            name = f"{folder}/{task.partitionId():06d}-{number:04d}-{task.taskAttemptId()}.tokens"
            counts = pa.array([len(t) // 4 for t in texts], pa.int64())
            index = pa.RecordBatch.from_arrays([pa.array(keys, id_type), counts], ["id", "n_tokens"])
            system, path = _located(name)
            system.create_dir(path.rpartition("/")[0])
            with system.open_output_stream(path) as out:
                for part in pack(np.frombuffer(b"".join(texts), "<u4"), index):
                    out.write(part)
            return pa.RecordBatch.from_pylist([{"task": task.partitionId(), "number": number, "file": name,
                                                "documents": len(texts), "tokens": size // 4}], row)

        for batch in batches:
            ids_of = iter(batch.column(0).to_pylist())
            for group in groups(value.as_py() or "" for value in batch.column(1)):
                for found in encode(group):
                    ids = found.tobytes() + last
                    keys.append(next(ids_of))
                    texts.append(ids)
                    size += len(ids)
                    if size >= 4 * shard_tokens:
                        yield shard()
                        number, keys, texts, size = number + 1, [], [], 0
        if texts:
            yield shard()

    row = pa.schema({"task": pa.int32(), "number": pa.int32(), "file": pa.string(),
                     "documents": pa.int64(), "tokens": pa.int64()})
    order = [F.asc_nulls_first("__id"), F.asc("__tie")]
    sorted_docs = docs.select(F.col(id_column).alias("__id"), F.col(text).alias("__text"),
                              F.xxhash64(text).alias("__tie")).repartitionByRange(*order).sortWithinPartitions(*order)
    shards = written(sorted_docs.select("__id", "__text").mapInArrow(
        run, "task int, number int, file string, documents long, tokens long"), "token-shards")
    # One row for each file of millions of ids, so that one task can number them.
    by_place = Window.orderBy("task", "number")
    return shards.select(
        (F.row_number().over(by_place) - 1).alias("shard"), "file", "documents", "tokens",
        F.coalesce(F.sum("tokens").over(by_place.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("start"))


def _each_file(shards: DataFrame, look, schema: T.StructType) -> DataFrame:
    """What ``look(file, row)`` yields for each shard, one task a shard."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                system, path = _located(row["file"])
                with system.open_input_file(path) as source:
                    yield from look(TokenFile(source), row)

    return shards.repartitionByRange(max(1, shards.count()), "shard").mapInArrow(run, schema)


def read(shards: DataFrame, id_type: T.DataType = T.LongType(), id_column: str = "doc_id") -> DataFrame:
    """The documents of token files: their id, ``start`` (ids of all documents before),
    ``n_tokens`` and ``ids`` (binary, little-endian unsigned 32-bit integers)."""
    def look(file: TokenFile, row: dict, at_once: int = 1 << 21) -> Iterator[pa.RecordBatch]:
        ids, sizes = file.all_tokens(), file.documents["n_tokens"].to_numpy()
        ends = np.cumsum(sizes)
        groups = np.flatnonzero(np.diff((ends - sizes) // at_once, prepend=-1)).tolist() + [len(ends)]
        for first, last in zip(groups, groups[1:]):
            starts = ends[first:last] - sizes[first:last]
            data = ids[starts[0]:ends[last - 1]].astype("<u4")
            bounds = 4 * (np.append(starts, ends[last - 1]) - starts[0])
            binary = pa.Array.from_buffers(pa.large_binary(), last - first,
                                           [None, pa.py_buffer(bounds.astype("<i8")), pa.py_buffer(data)])
            yield pa.RecordBatch.from_arrays(
                [file.documents["id"].slice(first, last - first).combine_chunks(), pa.array(starts + row["start"]),
                 pa.array(sizes[first:last]), binary.cast(pa.binary())], [id_column, "start", "n_tokens", "ids"])

    schema = T.StructType([T.StructField(id_column, id_type), T.StructField("start", T.LongType()),
                           T.StructField("n_tokens", T.LongType()), T.StructField("ids", T.BinaryType())])
    return _each_file(shards, look, schema)


def count_tokens(shards: DataFrame, tokens: list[int]) -> DataFrame:
    """How often each of some ids occurs in all shards: ``token`` and ``n``, with 0 for none."""
    wanted = sorted(set(tokens))

    def look(file: TokenFile, row: dict) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_pydict({"token": pa.array(wanted, pa.int64()),
                                          "n": pa.array([file.count(t) for t in wanted], pa.int64())})

    schema = T.StructType([T.StructField("token", T.LongType()), T.StructField("n", T.LongType())])
    found = _each_file(shards, look, schema)
    none = shards.sparkSession.createDataFrame([(t, 0) for t in wanted], schema)
    return found.union(none).groupBy("token").agg(F.sum("n").alias("n"))


def find_tokens(shards: DataFrame, token: int, id_type: T.DataType = T.LongType(),
                id_column: str = "doc_id") -> DataFrame:
    """Every place of an id: the document and the position in it, from 0."""
    def look(file: TokenFile, row: dict) -> Iterator[pa.RecordBatch]:
        ends = np.cumsum(file.documents["n_tokens"].to_numpy())
        for first in range(0, file.count(token), 1 << 16):
            at = file.places(token, first, first + (1 << 16))
            document = np.searchsorted(ends, at, "right")
            starts = np.append(0, ends)[document]
            yield pa.RecordBatch.from_arrays([file.documents["id"].take(pa.array(document)).combine_chunks(),
                                              pa.array(at - starts)], [id_column, "position"])

    return _each_file(shards, look, T.StructType([T.StructField(id_column, id_type),
                                                  T.StructField("position", T.LongType())]))
