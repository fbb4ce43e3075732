"""Messages that bring the readers of a feature topic in line with a changed store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmap.schema import ATTRIBUTE_NAMES
from eventmap.session import written
from eventmap.sources.versions import read_version, write_version
from eventmap.streaming.features import classify_messages, feature_messages_of

# Folders of the kept fids; each write replaces them all.
PARTS = 16


def keep_fids(features: DataFrame, path: str) -> None:
    """Make the distinct fids of ``features`` the next version of the table in ``path``."""
    fids = features.select("fid").distinct()
    write_version(fids.withColumn("part", F.pmod(F.xxhash64("fid"), F.lit(PARTS)).cast("int")), path, "part")


def kept_fids(spark: SparkSession, path: str) -> DataFrame:
    return read_version(spark, path, "fid string, part int").select("fid")


def change_messages(before: DataFrame, after: DataFrame) -> DataFrame:
    """One message for each fid that only one side has: the feature if it is new in ``after``, a
    deletion (no value) if it was only in ``before``.  Repeated rows count once.

    Only fids are compared; whole features are read for the new ones alone.
    """
    sides = before.select("fid", F.lit(False).alias("new")).union(after.select("fid", F.lit(True).alias("new")))
    changed = written(sides.groupBy("fid").agg(F.min("new").alias("new"), F.max("new").alias("stays"))
                      .where("new = stays").drop("stays"), "changed-fids")
    added = after.join(changed.where("new"), "fid", "left_semi").dropDuplicates(["fid"])
    gone = changed.where("not new").select(F.col("fid").cast("binary").alias("key"), F.lit(None).cast("binary").alias("value"))
    return feature_messages_of(added).union(gone)


def typed_changes(records: DataFrame) -> DataFrame:
    """Messages parsed back: fid, deleted, and the attributes, all null for a deletion."""
    return classify_messages(records).select(
        "fid", F.col("is_delete").alias("deleted"),
        *[F.when(~F.col("is_delete"), F.col(f"_p.attrs.{n}")).alias(n) for n in ATTRIBUTE_NAMES])
