"""Daily ingest: export lines -> strict box -> features -> store, quarantine, report.

The lines are read and converted once into a staging table (Parquet in the
shared folder), which cuts the lineage.  The store, the quarantine and the
per-day report are then three cheap reads of that table instead of three
re-scans of the text.  Out-of-box lines are staged only as
(file_name, line_no, outcome), so the staging table stays close to the size
of the in-box rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventmap.functions.parsing import file_day_of
from eventmap.operators.convert import box_flag, convert_lines
from eventmap.schema import ATTRIBUTE_NAMES, DEFAULT_BOX
from eventmap.sources import store as fstore
from eventmap.sources.export_files import SPLIT_KEYS, number_lines
from eventmap.sources.versions import read_version, write_version


def classify_lines(lines: DataFrame, box: tuple[float, float, float, float] = DEFAULT_BOX
                   ) -> DataFrame:
    """Every line with its outcome, and the converted feature for in-box lines.

    Columns: file_name, line_no, file_day, load_id (yyyyMMdd of the file
    day), outcome, line (kept for rejected lines only), fid and the 27
    attributes (NULL unless stored).
    """
    keys = tuple(c for c in ("line_no", *SPLIT_KEYS) if c in lines.columns)
    flagged = box_flag(lines, box)
    conv = convert_lines(flagged, keep=("file_name", *keys, "line", "in_box"))
    inside = F.col("in_box")
    outcome = F.when(~inside, F.lit("outside_box")).otherwise(
        F.coalesce(F.col("reject_reason"), F.lit("stored")))
    stored = outcome == F.lit("stored")
    return conv.select(
        "file_name", *keys,
        file_day_of("file_name").alias("file_day"),
        F.substring("file_name", 1, 8).alias("load_id"),
        outcome.alias("outcome"),
        F.when(inside & F.col("reject_reason").isNotNull(), F.col("line")).alias("line"),
        F.when(inside, F.col("fid")).alias("fid"),
        *[F.when(stored, F.col(n)).alias(n) for n in ATTRIBUTE_NAMES])


@dataclass
class IngestResult:
    """Where an ingest wrote, with lazy views of its outputs.

    ``staged`` is the staging table as written; ``staging`` adds line
    numbers, which only the quarantine needs (numbering joins every row with
    per-split counts, so the store and the report read ``staged``).
    """

    staging: DataFrame
    store_root: str
    name: str
    quarantine_path: str
    staged: DataFrame | None = None

    def _rows(self) -> DataFrame:
        return self.staged if self.staged is not None else self.staging

    def stored_rows(self) -> DataFrame:
        return (self._rows().where(F.col("outcome") == "stored")
                .select("fid", *ATTRIBUTE_NAMES, "load_id"))

    def quarantine(self) -> DataFrame:
        spark = self.staging.sparkSession
        schema = "file_name string, line_no long, reason string, line string, load_id string"
        return read_version(spark, self.quarantine_path, T.StructType.fromDDL(schema)).drop("load_id")

    def count_outcomes(self) -> DataFrame:
        """Line counts per load, file day and outcome (every line counts once)."""
        return (self._rows().groupBy("load_id", "file_day", "outcome")
                .agg(F.count(F.lit(1)).alias("lines")))

    def report(self) -> DataFrame:
        """The report kept beside the store: lines per file day and outcome."""
        schema = "file_day date, outcome string, lines long, load_id string"
        return read_version(self.staging.sparkSession, report_path_of(self.store_root, self.name),
                            T.StructType.fromDDL(schema)).drop("load_id")


def quarantine_path_of(root: str, name: str) -> str:
    return f"{fstore.store_path(root, name)}.quarantine"


def report_path_of(root: str, name: str) -> str:
    return f"{fstore.store_path(root, name)}.report"


def ingest_lines(lines: DataFrame, staging_path: str, store_root: str, name: str,
                 box: tuple[float, float, float, float] = DEFAULT_BOX, bits: int = 4,
                 replace: bool = False, load_ids: list[str] | None = None) -> IngestResult:
    """Ingest export lines into the feature store.

    ``lines`` holds file_name, line and either line_no or the split keys of
    :func:`eventmap.sources.export_files.scan_lines_unnumbered` (then the
    text is read once and numbered from the staging table).

    ``replace=False`` writes a new store (overwriting ``root/name``).
    ``replace=True`` replaces only the loads in ``load_ids`` (the file days
    read) and keeps every other load.  Rejected in-box lines go to the
    quarantine folder beside the store, with file, line number, reason and
    the original text, and line counts per file day and outcome to a report
    folder.  Both are replaced together with the loads they describe.
    """
    spark: SparkSession = lines.sparkSession
    # Staged by load when loads are replaced, so that replacing one load
    # reads only its own folder.
    writer = classify_lines(lines, box).write.mode("overwrite")
    if replace:
        writer = writer.partitionBy("load_id")
    writer.parquet(staging_path)
    staged_schema = classify_lines(lines, box).schema
    staged = spark.read.schema(staged_schema).parquet(staging_path)
    staging = staged
    if "_row" in staging.columns:
        # Lines were staged with their split keys: number them from the
        # staged key columns instead of reading the text a second time.
        staging = number_lines(staging)
    result = IngestResult(staging, store_root, name, quarantine_path_of(store_root, name),
                          staged=staged)

    rows = result.stored_rows()
    if replace:
        fstore.replace_loads(rows, store_root, name, load_ids or [], bits=bits)
    else:
        # A new store: laid out by day and cell, the load kept as a column.
        fstore.write_features(rows, store_root, name, bits=bits, mode="overwrite")

    rejects = staging.where(F.col("outcome").startswith("bad_")).select(
        "file_name", "line_no", F.col("outcome").alias("reason"), "line", "load_id")
    counts = result.count_outcomes()
    for df, path in ((rejects, result.quarantine_path), (counts, report_path_of(store_root, name))):
        # Loads without rejects now lose those of an earlier run.
        write_version(df, path, "load_id", replaced=[f"load_id={i}" for i in load_ids or []] if replace else None)
    return result
