"""Finding benchmark items inside training documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmap.llm.common import bound, words, written


def shingles(text: Column, width: int) -> Column:
    """The word shingles of a lower-cased text in order; fewer words than
    ``width`` form one shingle, none form no shingle."""
    return bound(words(F.lower(text)), lambda w: F.when(F.size(w) > 0, F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(w) - width, F.lit(0))),
        lambda i: F.array_join(F.slice(w, i + 1, width), " "))).otherwise(F.array().cast("array<string>")))


def find_leaks(docs: DataFrame, items: DataFrame, key: str = "doc_id", item_key: str = "item_id",
               text: str = "text", item_text: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """The documents that contain ``percent`` or more of an item's distinct shingles.

    Returns ``key``, ``item_key``, ``n_shared`` and ``n_shingles`` (of the item), a row
    for each such pair and row of ``docs``.

    An item of n shingles is sketched by the smallest hashes among them, so many
    that a document without any of these misses too much of the item.  Items
    are partitioned by size: a partition's largest sketched hash bounds what a
    document has to look up, and documents too short for a partition skip it.
    The pairs that meet are verified on the shingles themselves.

    Items or documents without words match nothing.  Null keys are kept, and
    repeated rows of ``items`` count as one.
    """
    known = items.select(F.col(item_key).alias("item"),
                         F.array_distinct(shingles(F.col(item_text), width)).alias("parts")) \
                 .where("size(parts) > 0").distinct()
    n = F.size("parts")
    hashes = F.array_sort(F.transform("parts", lambda s: F.xxhash64(s)))
    sketches = written(known.select(
        F.floor(F.log2(n)).cast("int").alias("class"),
        F.explode(F.slice(hashes, 1, n - F.ceil(n * percent / 100).cast("int") + 1)).alias("hash"),
        "item", F.xxhash64("parts").alias("version")), "item-sketches")
    # At most 31 partitions: sizes double from one to the next.
    bounds = sketches.groupBy("class").agg(F.max("hash")).collect()

    def looked_up(found: Column) -> Column:
        limit = F.greatest(F.lit(None).cast("long"), F.lit(None).cast("long"), *[
            F.when(100 * F.size(found) >= percent * 2 ** size, F.lit(top)) for size, top in bounds])
        return bound(limit, lambda most: F.filter(
            F.transform(found, lambda s: F.xxhash64(s)), lambda h: h <= most))

    own = docs.select(F.col(key).alias("doc"), F.xxhash64(text).alias("of"), F.col(text).alias("body"))
    met = written(own.select("doc", "of", F.explode(bound(shingles(F.col("body"), width), looked_up)).alias("hash"))
                  .join(sketches, "hash").select("doc", "of", "item", "version").distinct()
                  .groupBy("doc", "of").agg(F.collect_list(F.struct("item", "version")).alias("met")), "met")
    a, b = own.alias("a"), met.alias("b")
    read = a.join(b, F.col("a.doc").eqNullSafe(F.col("b.doc")) & (F.col("a.of") == F.col("b.of"))) \
            .select("a.doc", F.array_distinct(shingles(F.col("body"), width)).alias("has"),
                    F.col("b.met").alias("met"))
    pairs = read.select("doc", "has", F.explode("met").alias("m")).join(
        known.select(F.struct("item", F.xxhash64("parts").alias("version")).alias("m"), "parts"), "m")
    shared = F.size(F.array_intersect("parts", "has")).cast("long")
    return pairs.select(F.col("doc").alias(key), F.col("m.item").alias(item_key), shared.alias("n_shared"),
                        F.size("parts").cast("long").alias("n_shingles")) \
                .where(100 * F.col("n_shared") >= percent * F.col("n_shingles"))


def without_leaks(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The documents that contain no item.  Rows are told apart by key and text, so one with
    a null or repeated key doesn't take others along."""
    row = F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("text"))
    leaks = written(find_leaks(docs.select(row.alias("row"), F.col(text).alias("text")), items, "row", **options)
                    .select(F.col("row").alias("__leaked")).distinct(), "leaks")
    return docs.join(leaks, row.eqNullSafe(leaks["__leaked"]), "anti")
