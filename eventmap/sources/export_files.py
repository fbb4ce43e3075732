"""Daily export files: headerless tab-separated text, one file set per day.

Files are named ``yyyyMMdd`` followed by more text (``20240101.export.csv``);
a day may have several.  Lines are read as text (line feed separated, no
quoting) so that the original bytes stay available for the content id and
the quarantine, and fields are cut from them as text.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventmap.functions.parsing import raw_field, split_fields
from eventmap.schema import EXPORT_FIELDS
from eventmap.session import glob_names


def _as_list(paths: str | Sequence[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


SPLIT_KEYS = ("_path", "_block", "_row")


def scan_lines_unnumbered(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read text files as (file_name, line) plus the split keys of each line.

    ``_path`` and ``_block`` name the file split a line was read from and
    ``_row`` its position in the scan (``monotonically_increasing_id``
    numbers rows in scan order inside a task, and the split-to-task
    assignment of a file scan is fixed by the listing).  :func:`number_lines`
    turns these into line numbers.
    """
    return (spark.read.option("lineSep", "\n").text(_as_list(paths))
            .select(F.col("_metadata.file_name").alias("file_name"),
                    F.col("value").alias("line"),
                    F.col("_metadata.file_path").alias("_path"),
                    F.col("_metadata.file_block_start").alias("_block"),
                    F.monotonically_increasing_id().alias("_row")))


def number_lines(df: DataFrame) -> DataFrame:
    """Replace the split keys of :func:`scan_lines_unnumbered` rows by line_no.

    A large file is read in several splits, so a line's position in its file
    is its position inside its split plus the lines of the earlier splits of
    that file.  The per-split counts form a small table that is broadcast back:
    three longs for each file split, so 20 MB for 100 TB in splits of 128 MB.  The
    lines themselves are never shuffled or sorted.  When ``df`` is a written
    table, the counting pass reads only the three key columns.  Otherwise the
    text is read twice, and a split that the two readings cut differently is
    an error; no line is ever left out.
    """
    df = df.withColumn("_split", F.xxhash64("_path", "_block"))
    splits = (df.groupBy("_path", "_block", "_split")
              .agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n")))
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1)
    splits = splits.select("_split", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"))
    rest = [c for c in df.columns if c not in (*SPLIT_KEYS, "_split", "file_name", "line_no")]
    shift = F.coalesce("_shift", F.raise_error(F.lit("the files were split differently when counted")).cast("long"))
    return (df.join(F.broadcast(splits), "_split", "left")
            .select("file_name", (F.col("_row") + shift + 1).alias("line_no"), *rest))


def scan_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read text files as (file_name, line_no, line); line_no counts from 1."""
    return number_lines(scan_lines_unnumbered(spark, paths)).select("file_name", "line_no", "line")


def export_fields(line: str = "line") -> list:
    """The 42 positional text columns _c0.._c41 of a line, untrimmed.

    Empty and missing fields are NULL; fields after the 42nd are dropped.
    """
    fields = split_fields(line)
    return [F.nullif(raw_field(fields, i + 1), F.lit("")).alias(f"_c{i}")
            for i in range(EXPORT_FIELDS)]


def scan_delimited(spark: SparkSession, paths: str | Sequence[str], sep: str = "\t",
                   n_cols: int = EXPORT_FIELDS) -> DataFrame:
    """Headerless delimited text as file_name, line_no and ``n_cols`` text
    columns _c0.. (no quoting, nothing trimmed, empty or missing as NULL,
    extra fields dropped).  Any Hadoop path or glob works."""
    lines = scan_lines(spark, paths)
    fields = F.split(F.col("line"), _regex_quote(sep), -1)
    return lines.select("file_name", "line_no", *[
        F.nullif(F.get(fields, i), F.lit("")).alias(f"_c{i}") for i in range(n_cols)])


def _regex_quote(sep: str) -> str:
    return re.escape(sep)


def scan_export_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Export files as file_name, line_no and the 42 positional text columns."""
    return scan_lines(spark, paths).select("file_name", "line_no", *export_fields("line"))


def _days(start: dt.date, end: dt.date) -> list[dt.date]:
    if end < start:
        raise ValueError(f"end {end} is before start {start}")
    return [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]


def day_globs(spark: SparkSession, root: str, start: dt.date | str, end: dt.date | str,
              suffix: str = "*") -> list[str]:
    """One glob per day from start to end, both inclusive: ``root/yyyyMMdd<suffix>``.

    Raises FileNotFoundError when a day in the range has no file, since a
    missing day would otherwise silently shrink the load.
    """
    start = dt.date.fromisoformat(str(start))
    end = dt.date.fromisoformat(str(end))
    root = root.rstrip("/")
    globs, missing = [], []
    for day in _days(start, end):
        pattern = f"{root}/{day:%Y%m%d}{suffix}"
        if not glob_names(spark, pattern):
            missing.append(day.isoformat())
        globs.append(pattern)
    if missing:
        raise FileNotFoundError(f"no export file under {root} for day(s): {', '.join(missing)}")
    return globs


def scan_date_range(spark: SparkSession, root: str, start: dt.date | str,
                    end: dt.date | str, suffix: str = "*") -> DataFrame:
    """Lines of the files of each day from start to end with their file day.

    Only the files of those days are listed and read.
    """
    lines = scan_lines(spark, day_globs(spark, root, start, end, suffix))
    return lines.select(F.try_to_date(F.substring("file_name", 1, 8), "yyyyMMdd")
                        .alias("file_day"), "file_name", "line_no", "line")


def write_delimited(df: DataFrame, path: str, sep: str = "\t",
                    n_fields: int = EXPORT_FIELDS) -> None:
    """Write rows of positional text columns as headerless delimited text.

    The target folder is replaced.  Fields are written exactly (no quoting,
    no trimming), NULL as empty.
    """
    cols = [F.coalesce(F.col(f"_c{i}"), F.lit("")) for i in range(n_fields)]
    (df.select(F.concat_ws(sep, *cols).alias("value"))
       .write.mode("overwrite").option("lineSep", "\n").text(path))


def read_delimited_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a delimited-text folder back as one ``line`` per row."""
    return spark.read.option("lineSep", "\n").text(path).select(F.col("value").alias("line"))
