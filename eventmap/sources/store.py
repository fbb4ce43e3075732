"""The feature store: features as Parquet under ``root/name``.

Layout: ``[load_id=…/]day=…/z2=…/part-*.parquet``.  ``day`` is the date of
``dtg``; ``z2`` is the Z-order cell of ``geom`` at the store's cell size,
which is kept in the ``geom`` field metadata so a reader needs only the root
and the type name.  Stores that carry loads put ``load_id`` first, so that a
load can be replaced as one folder (static overwrite) without touching the
other loads, even when a later file adds rows to an earlier day.

Writes go through a rebalance on the partition columns: adaptive execution
splits a hot (day, cell) over several writers and packs small ones, so one
crowded cell does not funnel through a single task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventmap.functions.geometry import cover_cells, strictly_inside, z2_cell
from eventmap.schema import FEATURE_COLUMNS
from eventmap.session import path_exists
from eventmap.sources.versions import read_version, write_version

BITS_KEY = "z2_bits"


def store_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def with_layout(df: DataFrame, bits: int) -> DataFrame:
    """Add the partition columns ``day`` and ``z2`` (cell of ``bits`` bits)."""
    geom_field = next(f for f in df.schema.fields if f.name == "geom")
    meta = dict(geom_field.metadata or {})
    meta.update({BITS_KEY: bits, "srid": 4326})
    return (df.withColumn("day", F.to_date("dtg"))
              .withColumn("z2", z2_cell("geom", bits))
              .withColumn("geom", F.col("geom").alias("geom", metadata=meta)))


def stored_bits(spark: SparkSession, root: str, name: str) -> int | None:
    """The cell size of an existing store, or None when there is no store."""
    path = store_path(root, name)
    if not path_exists(spark, path):
        return None
    schema = read_version(spark, path).schema
    meta = schema["geom"].metadata or {}
    return int(meta[BITS_KEY]) if BITS_KEY in meta else None


def _check_bits(spark: SparkSession, root: str, name: str, bits: int) -> None:
    have = stored_bits(spark, root, name)
    if have is not None and have != bits:
        raise ValueError(f"store {store_path(root, name)} uses {have}-bit cells, not {bits}")


def write_features(df: DataFrame, root: str, name: str, bits: int = 4,
                   mode: str = "overwrite", by_load: bool = False,
                   max_records_per_file: int = 5_000_000) -> None:
    """Store features partitioned by [load_id,] day and cell.

    ``mode='overwrite'`` replaces the whole store; ``'append'`` adds files and
    refuses a store whose cell size differs.
    """
    spark, path = df.sparkSession, store_path(root, name)
    if mode == "append":
        _check_bits(spark, root, name, bits)
    parts = (["load_id"] if by_load else []) + ["day", "z2"]
    out = with_layout(df, bits)
    if path_exists(spark, path):
        write_version(out, path, *parts, replaced=[] if mode == "append" else None,
                      maxRecordsPerFile=max_records_per_file)
    else:
        (out.hint("rebalance", *parts).write.option("maxRecordsPerFile", max_records_per_file)
            .partitionBy(*parts).parquet(path))


def replace_loads(df: DataFrame, root: str, name: str, load_ids: Iterable[str],
                  bits: int = 4) -> None:
    """Replace whole loads of a store laid out by load; other loads stay as they are."""
    _check_bits(df.sparkSession, root, name, bits)
    ids = sorted(set(load_ids))
    write_version(with_layout(df.where(F.col("load_id").isin(ids)), bits), store_path(root, name),
                  "load_id", "day", "z2", replaced=[f"load_id={i}" for i in ids])


def compact_loads(spark: SparkSession, root: str, name: str) -> None:
    """Rewrite a store's many small files into one or a few for each load, day and
    cell.  No row changes, and the old files serve readers until the new ones are complete."""
    write_features(read_features(spark, root, name), root, name,
                  bits=stored_bits(spark, root, name) or 4, by_load=True)


def keep_latest_copies(spark: SparkSession, root: str, name: str) -> None:
    """Rewrite a store with one row for each feature id, that of the latest load."""
    write_features(latest_copies(read_features(spark, root, name)), root, name,
                  bits=stored_bits(spark, root, name) or 4)


def read_features(spark: SparkSession, root: str, name: str,
                  keep_layout: bool = False) -> DataFrame:
    """Load one feature type from a store root, given only root and name.

    The schema comes from the store itself.  ``load_id`` is returned as text
    whatever its folder names look like; ``day`` and ``z2`` are layout
    helpers and are dropped unless ``keep_layout``.
    """
    path = store_path(root, name)
    found = read_version(spark, path).schema
    fields = []
    for f in found.fields:
        if f.name == "load_id":
            f = T.StructField("load_id", T.StringType())
        elif f.name == "day":
            f = T.StructField("day", T.DateType())
        elif f.name == "z2":
            f = T.StructField("z2", T.IntegerType())
        fields.append(f)
    df = read_version(spark, path, T.StructType(fields))
    cols = [c for c in FEATURE_COLUMNS if c in df.columns]
    cols += [c for c in df.columns if c not in (*cols, "load_id", "day", "z2")]
    if "load_id" in df.columns:
        cols.append("load_id")
    if keep_layout:
        cols += ["day", "z2"]
    return df.select(*cols)


def read_pruned(spark: SparkSession, root: str, name: str,
                box: tuple[float, float, float, float] | None = None,
                days: tuple[dt.date | str, dt.date | str] | None = None,
                keep_layout: bool = False) -> DataFrame:
    """Rows of a day range strictly inside a box, reading only matching partitions.

    The day range becomes a partition filter on ``day``; the box becomes a
    partition filter on the cells it covers (at the store's cell size) and an
    exact strict test on ``geom`` that Parquet also receives as pushed
    filters.  The result equals a full scan with the same test.
    """
    bits = stored_bits(spark, root, name)
    df = read_features(spark, root, name, keep_layout=True)
    if days is not None:
        lo, hi = (dt.date.fromisoformat(str(d)) for d in days)
        df = df.where(F.col("day").between(F.lit(lo), F.lit(hi))
                      & F.col("dtg").isNotNull())
    if box is not None:
        if bits is None:
            raise ValueError("store has no cell size; cannot prune by box")
        west, south, east, north = (float(v) for v in box)
        cells = spark.range(1).select(F.explode(cover_cells(
            F.lit(west), F.lit(south), F.lit(east), F.lit(north), bits)).alias("c"))
        cell_list = sorted(int(r.c) for r in cells.collect())
        df = df.where(F.col("z2").isin(cell_list)
                      & strictly_inside(F.col("geom.x"), F.col("geom.y"), box))
    if not keep_layout:
        df = df.drop("day", "z2")
    return df


def copy_store(spark: SparkSession, src_root: str, dst_root: str, name: str,
               bits: int | None = None) -> None:
    """Copy a feature type to another root, optionally at another cell size.

    Every row keeps its fid and attributes; the source is only read.  A copy that
    exists is replaced, so the job can be run again.
    """
    src = read_features(spark, src_root, name)
    if bits is None:
        bits = stored_bits(spark, src_root, name) or 4
    write_features(src, dst_root, name, bits=bits)


def latest_copies(features: DataFrame, key: str = "fid", order: str = "load_id") -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` (the latest load).

    ``max_by`` aggregates partially in every task, so a fid repeated many
    times is reduced before the shuffle.  Running it on its own output
    changes nothing.
    """
    cols = features.columns
    return (features.groupBy(key).agg(F.max_by(F.struct(*cols), F.col(order)).alias("_r"))
            .select(*[F.col(f"_r.{c}").alias(c) for c in cols]))
