"""Reproducible shuffle of a table into evenly filled shards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def permuted(x: Column, n: Column, seed: int = 0, rounds: int = 6) -> Column:
    """Where a seeded permutation of 0 .. n-1 sends ``x``.

    A Feistel network permutes the grid of a x b cells, the smallest
    near-square one with at least n cells.  A number sent past n-1 is sent on
    (cycle walking) until it falls below n; at most a*b - n steps can miss.
    """
    a = F.ceil(F.sqrt(n)).cast("long")
    b = F.ceil(n / a).cast("long")

    def swap(s: Column, key: Column) -> Column:
        mixed = F.pmod(s["l"] + F.pmod(F.xxhash64(F.lit(seed), key, s["r"]), s["l_size"]), s["l_size"])
        return F.struct(s["r"].alias("l"), mixed.alias("r"),
                        s["r_size"].alias("l_size"), s["l_size"].alias("r_size"))

    def once(v: Column) -> Column:
        start = F.struct(F.floor(v / b).cast("long").alias("l"), F.pmod(v, b).alias("r"),
                         a.alias("l_size"), b.alias("r_size"))
        return F.aggregate(F.array(*map(F.lit, range(2 * (rounds // 2)))), start, swap,
                           lambda s: s["l"] * b + s["r"])

    def walk(v: Column, steps: Column) -> Column:
        return F.aggregate(F.sequence(F.lit(0).cast("long"), steps), v,
                           lambda y, _: F.when(y < n, y).otherwise(once(y)))

    first = once(x)
    return F.when(first < n, first).otherwise(walk(first, a * b - n))


def numbered(rows: DataFrame, key: str, buckets: int = 4096) -> DataFrame:
    """Add ``__row``, a gapless number from 0 that depends on the keys alone, and
    ``__rows``, the number of rows.

    Rows are ranked inside hash buckets, and the bucket sizes (a table of at
    most ``buckets`` rows) give each bucket's first number; no task sees all
    rows.  Keys should be unique or nearly so: equal keys share a bucket.
    """
    keyed = rows.withColumn("__hash", F.xxhash64(key)) \
                .withColumn("__bucket", F.pmod("__hash", F.lit(buckets)).cast("int"))
    sizes = keyed.groupBy("__bucket").agg(F.count("*").alias("__size"))
    ordered = Window.orderBy("__bucket")
    offsets = sizes.select("__bucket",
                           (F.sum("__size").over(ordered) - F.col("__size")).alias("__first"),
                           F.sum("__size").over(Window.partitionBy()).alias("__rows"))
    rank = F.row_number().over(Window.partitionBy("__bucket").orderBy("__hash", key))
    return (keyed.withColumn("__rank", rank).join(F.broadcast(offsets), "__bucket")
            .withColumn("__row", F.col("__first") + F.col("__rank") - 1)
            .drop("__hash", "__bucket", "__rank", "__first"))


def into_shards(rows: DataFrame, key: str, shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` and ``slot``: a seeded shuffle of all rows over ``shards``.

    Shard sizes differ by one row at most, and the slots of a shard run from 0
    without gaps.  Both follow from the row's number, the row count and the
    seed, so any row's place can be computed without moving data.  The result
    depends on the set of keys, not on how the table is laid out.  Null keys
    are numbered like any other value; rows with equal keys may trade places.
    An empty table stays empty.
    """
    placed = numbered(rows, key).withColumn("__at", permuted(F.col("__row"), F.col("__rows"), seed))
    return (placed.withColumn("shard", F.pmod("__at", F.lit(shards)).cast("int"))
            .withColumn("slot", F.floor(F.col("__at") / shards).cast("long"))
            .drop("__row", "__rows", "__at"))


def write_shards(placed: DataFrame, path: str, files_per_shard: int = 8) -> None:
    """Write one folder per shard, its rows in slot order over up to
    ``files_per_shard`` files (file names sort in slot order)."""
    shards = placed.agg(F.max("shard")).first()[0]
    (placed.repartitionByRange(files_per_shard * ((shards or 0) + 1), "shard", "slot")
     .sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path))
