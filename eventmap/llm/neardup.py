"""Near-duplicate documents: b-bit MinHash signatures joined by Hamming distance."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmap.llm.common import written
from eventmap.llm.hashing import WordHashes, sequences

# A signature has CHUNKS * WIDTH values of 16 bits.  Two signatures that differ in
# fewer than 2 * CHUNKS values differ in at most one value of some chunk, so
# they share one of the keys that leave out one value of a chunk.
CHUNKS, WIDTH = 8, 5
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_SEEDS = np.random.default_rng(20).integers(1 << 62, (1 << 63) - 1, (CHUNKS * WIDTH + 8, 2)).astype("uint64") | 1


def shingle_set(text: str | None, hashes: WordHashes, width: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct word shingles of a text; fewer words
    than ``width`` form one shingle, none form no shingle."""
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return np.empty(0, "uint64")
    return np.unique(sequences(hashes.of(words), slice(None), min(width, len(words))))


def search_keys(shingles: np.ndarray) -> np.ndarray:
    """The keys of a set's signature, one for each value left out of its chunk."""
    least = np.full(CHUNKS * WIDTH, np.iinfo("uint64").max, "uint64")
    for start in range(0, len(shingles), 1 << 14):
        part = shingles[start:start + (1 << 14)]
        for i in range(CHUNKS * WIDTH):
            least[i] = min(least[i], ((part ^ _SEEDS[i, 0]) * _SEEDS[i, 1]).min())
    values = ((least >> np.uint64(16)) & np.uint64(0xFFFF)).reshape(CHUNKS, WIDTH)
    keys = np.empty((CHUNKS, WIDTH), "uint64")
    for out in range(WIDTH):
        rest = np.delete(values, out, axis=1)
        keys[:, out] = (rest << (np.arange(WIDTH - 1, dtype="uint64") * np.uint64(16))).sum(axis=1, dtype="uint64")
    places = np.arange(CHUNKS * WIDTH, dtype="uint64").reshape(CHUNKS, WIDTH)
    return ((keys ^ (places * _SEEDS[-2, 0])) * _SEEDS[-3, 0]).ravel().view("int64")


def _sketched(docs: DataFrame, key: str, text: str, width: int) -> DataFrame:
    """Of each document: its set's size, a 128-bit digest of the set, and its keys."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            sizes, digests, keys = [], [], []
            for value in batch.column(1):
                found = shingle_set(value.as_py(), hashes, width)
                sizes.append(len(found))
                digests.append(xxhash.xxh3_128_digest(found.tobytes()))
                keys.append(search_keys(found) if len(found) else [])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(keys, pa.list_(pa.int64()))], names=["id", "n_shingles", "digest", "keys"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("id"), text).mapInArrow(
        run, f"id {kind}, n_shingles long, digest binary, keys array<long>")


def _confirmed(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, text, last = WordHashes(), None, None
        for batch in batches:
            linked = []
            for one, other in zip(batch.column("text_a"), batch.column("text_b")):
                mine, value = shingle_set(one.as_py(), hashes, width), other.as_py()
                if last is None or value != text:  # rows of one b mostly follow each other
                    text, last = value, shingle_set(value, hashes, width)
                shared = len(np.intersect1d(mine, last, assume_unique=True))
                linked.append(100 * shared >= percent * (len(mine) + len(last) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    kind = pairs.schema["a"].dataType.simpleString()
    texts = docs.select("id", "text")
    both = (pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b"))
    return both.select("a", "b", "text_a", "text_b").mapInArrow(run, f"a {kind}, b {kind}")


def _searched(groups: DataFrame, width: int, percent: int) -> DataFrame:
    """Compare the queries of each block with its targets, on the full sets.

    Rows are sorted by ``hub`` and ``block``, and targets come before queries.  A query
    gets one link at most to each root other than its own.
    """
    def links(query: tuple, ids: list, roots: np.ndarray, shingles: np.ndarray, sizes: np.ndarray, starts: np.ndarray):
        own, root, found = query
        shared = np.add.reduceat(np.isin(shingles, found, kind="sort"), starts, dtype="int64")
        near = (100 * shared >= percent * (sizes + len(found) - shared)) & (roots != root)
        for i in np.flatnonzero(near)[np.unique(roots[near], return_index=True)[1]]:
            yield own, ids[i]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, place, targets, packed = WordHashes(), None, [], None
        for batch in batches:
            out = []
            for hub, block, query, own, root, text in zip(*(batch.column(c).to_pylist() for c in range(5)), batch.column(5)):
                if (hub, block) != place:
                    place, targets, packed = (hub, block), [], None
                entry = own, root, shingle_set(text.as_py(), hashes, width)
                if not query:
                    targets.append(entry)
                elif targets:
                    if packed is None:
                        sizes = np.array([len(t[2]) for t in targets])
                        packed = ([t[0] for t in targets], np.array([t[1] for t in targets]),
                                  np.concatenate([t[2] for t in targets]), sizes, np.cumsum(sizes) - sizes)
                    out += links(entry, *packed)
            yield pa.RecordBatch.from_arrays([pa.array([p[i] for p in out], batch.column(3).type) for i in (0, 1)],
                                             names=["a", "b"])

    kind = groups.schema["id"].dataType.simpleString()
    return groups.select("hub", "block", "query", "id", "root", "text").mapInArrow(run, f"a {kind}, b {kind}")


def components(links: DataFrame, label: str = "components") -> DataFrame:
    """(id, root) for each id in ``links`` (a, b) that is connected to a smaller
    one: the smallest of its component.

    Alternates two star steps: each id hands its larger neighbours, then its
    smaller ones, to the smallest id it sees.  The number of steps grows with the
    logarithm of a component's size, and none gathers an id's neighbours.
    """
    edges = written(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                    .where("u != v").distinct(), label)
    seen = None
    while True:
        ways = edges.union(edges.select("v", "u"))
        least = ways.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
        large = ways.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select("u", "v", "m")
        edges = written(small.select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v")
                        .union(small.select("u", "m")).distinct(), label)
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == seen:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("root"))
        seen = state


def _apart(members: DataFrame, roots: DataFrame | None) -> DataFrame:
    """The members of buckets whose documents are not all connected yet, with the
    most connected document of the bucket as ``hub``."""
    now = members.withColumn("root", F.col("id")) if roots is None else \
        members.join(roots, "id", "left").withColumn("root", F.coalesce("root", "id"))
    hubs = now.groupBy("bucket").agg(F.max(F.struct("score", "id", "root")).alias("hub"),
                                     F.min("root").alias("low"), F.max("root").alias("high"))
    return now.join(hubs.where("low != high").select("bucket", "hub"), "bucket")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5,
                    percent: int = 80, block: int = 1000) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles have a Jaccard
    similarity of ``percent`` or more, directly or through others.

    Returns ``key``, ``n_shingles``, ``component_id`` (the smallest key of the group)
    and ``kept`` (whether that is the document itself) for each row.

    All pairs whose signatures differ in fewer than 16 of 40 values meet in a bucket
    (and most others above the similarity: at 80 percent, one pair in 40,000
    shares no search key).  Links are confirmed on the full sets.  Equal sets count as
    one document.  Each document is first compared with the most connected one of
    its buckets.  The few that stay apart are then searched for among all
    documents of their buckets, dealt out in blocks of ``block``; pairs of
    documents that are already connected are never formed.

    Texts without words are linked with nothing.  Rows with equal keys are one
    document; rows with a null key are kept and belong to no group.
    """
    rows = written(_sketched(docs, key, text, width), "sketches")
    sets = rows.where("id is not null and n_shingles > 0").groupBy("digest").agg(
        F.min("id").alias("id"), F.first("keys").alias("keys"))
    keyed = sets.select("id", F.explode("keys").alias("bucket"))
    shared = keyed.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = written(keyed.join(shared, "bucket"), "buckets")
    scores = written(members.groupBy("id").agg(F.sum("size").alias("score")), "scores")
    members = written(members.drop("size").join(scores, "id"), "buckets")
    source = written(docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
                     .join(scores, "id", "semi"), "texts")

    pairs = _apart(members, None).where("root != hub.root").groupBy("id").agg(F.max("hub").alias("hub")) \
        .select(F.col("id").alias("a"), F.col("hub.id").alias("b"))
    links = written(_confirmed(written(pairs, "pairs"), source, width, percent), "links")

    apart = written(_apart(members, components(links)), "apart")
    targets = apart.select(F.col("hub.id").alias("hub"), "id", "root").distinct()
    queries = apart.where("root != hub.root").select(F.col("hub.id").alias("hub"), "id", "root").distinct()
    blocks = targets.groupBy("hub").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    dealt = targets.join(blocks, "hub").select(
        "hub", F.pmod(F.xxhash64("id"), "blocks").cast("int").alias("block"), F.lit(False).alias("query"), "id", "root")
    asked = queries.join(blocks, "hub").select(
        "hub", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.lit(True).alias("query"), "id", "root")
    groups = dealt.union(asked).join(source, "id").repartition("hub", "block").sortWithinPartitions("hub", "block", "query")
    more = written(_searched(groups, width, percent), "links")

    same = rows.where("n_shingles > 0").select("digest", "id").join(
        sets.select("digest", F.col("id").alias("first")), "digest")
    copies = same.select(F.col("id").alias("a"), F.col("first").alias("b")).where("a != b")
    roots = components(links.union(more).union(copies))
    return rows.join(roots, "id", "left").select(
        F.col("id").alias(key), "n_shingles", F.coalesce("root", "id").alias("component_id"),
        F.coalesce(F.coalesce("root", "id") == F.col("id"), F.lit(True)).alias("kept"))
