"""Jobs over the raw export lines (file_name, line_no, line)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmap.functions.parsing import file_day_of, split_fields
from eventmap.operators.actor_network import actor_ranks
from eventmap.operators.convert import accepted, box_flag, convert_lines, fid_of, in_box
from eventmap.operators.history import add_to_history, read_history
from eventmap.operators.ingest import classify_lines
from eventmap.operators.views import sql_over_view
from eventmap.plans.tables import export_lines
from eventmap.schema import ATTRIBUTE_NAMES, DEFAULT_BOX, EXPORT_FIELDS
from eventmap.session import new_run_dir
from eventmap.sources import export_files as ef

# An example of a user's own SQL over the raw positional view: the named places
# of the default box with the most reported mentions (fields 37, 40, 41 and 32).
WEST, SOUTH, EAST, NORTH = DEFAULT_BOX
BUSY_PLACES_SQL = f"""
SELECT trim(_c36) AS place, count(*) AS lines, sum(try_cast(_c31 AS INT)) AS mentions
FROM raw_data
WHERE trim(_c36) <> ''
  AND try_cast(_c40 AS DOUBLE) BETWEEN {WEST} AND {EAST}
  AND try_cast(_c39 AS DOUBLE) BETWEEN {SOUTH} AND {NORTH}
GROUP BY 1
"""


def lines_of(spark: SparkSession, folder: str) -> DataFrame:
    return export_lines(spark, folder)


def feature_ids(spark: SparkSession, folder: str) -> DataFrame:
    """file_name, line_no and the content id of every line."""
    return export_lines(spark, folder).select("file_name", "line_no", fid_of("line").alias("fid"))


def convert_features(spark: SparkSession, folder: str) -> DataFrame:
    """Every line converted: fid, 27 attributes and reject_reason."""
    return convert_lines(lines_of(spark, folder), keep=("file_name", "line_no"))


def raw_box_filter(spark: SparkSession, folder: str, box=DEFAULT_BOX) -> DataFrame:
    return in_box(lines_of(spark, folder), box).select("file_name", "line_no", "line")


def raw_sql_view(spark: SparkSession, folder: str, sql: str = BUSY_PLACES_SQL,
                 view: str = "raw_data") -> DataFrame:
    """Name the positional table as a view and run user SQL over it."""
    raw = lines_of(spark, folder).select("file_name", "line_no", *ef.export_fields("line"))
    return sql_over_view(raw, sql, view)


def export_staged_rows(spark: SparkSession, folder: str, staging: str | None = None,
                       box=DEFAULT_BOX) -> DataFrame:
    """Write the in-box lines as headerless TSV to a staging folder (replacing
    it) and read the folder back."""
    staging = staging or new_run_dir(spark, "staged")
    kept = in_box(lines_of(spark, folder), box)
    fields = split_fields("line")
    positional = kept.select(*[F.get(fields, i).alias(f"_c{i}") for i in range(EXPORT_FIELDS)])
    ef.write_delimited(positional, staging)
    return ef.read_delimited_lines(spark, staging)


def ingest_report(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per file day and outcome (outside_box, stored or a reject reason)."""
    staged = classify_lines(lines_of(spark, folder))
    return staged.groupBy("file_day", "outcome").agg(F.count(F.lit(1)).alias("lines"))


def rejected_rows_quarantine(spark: SparkSession, folder: str,
                             quarantine: str | None = None) -> DataFrame:
    """In-box lines that fail conversion, written to a quarantine folder."""
    quarantine = quarantine or new_run_dir(spark, "quarantine")
    staged = classify_lines(lines_of(spark, folder))
    (staged.where(F.col("outcome").startswith("bad_"))
        .select("file_name", "line_no", F.col("outcome").alias("reason"), "line")
        .write.mode("overwrite").parquet(quarantine))
    return spark.read.schema("file_name string, line_no bigint, reason string, line string") \
        .parquet(quarantine)


def duplicate_event_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Texts on two or more lines: fid, occurrences, files, first and last file.

    Counted per (fid, file) first, so the final group per fid has one row
    per file however often a hot line repeats.
    """
    per_file = (export_lines(spark, folder).select(fid_of("line").alias("fid"), "file_name")
                .groupBy("fid", "file_name").agg(F.count(F.lit(1)).alias("n")))
    return (per_file.groupBy("fid")
            .agg(F.sum("n").alias("occurrences"), F.count(F.lit(1)).alias("files"),
                 F.min("file_name").alias("first_file"), F.max("file_name").alias("last_file"))
            .where(F.col("occurrences") >= 2))


def latest_event_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Per globalEventId, the accepted line published last, with its version count."""
    conv = accepted(convert_lines(lines_of(spark, folder), keep=("file_name", "line_no")))
    conv = conv.where(F.col("globalEventId").isNotNull())
    order = F.struct(F.substring("file_name", 1, 8), F.col("file_name"), F.col("line_no"))
    cols = ["fid", *ATTRIBUTE_NAMES, "file_name", "line_no"]
    return (conv.groupBy("globalEventId")
            .agg(F.max_by(F.struct(*cols), order).alias("v"), F.count(F.lit(1)).alias("versions"))
            .select(*[F.col(f"v.{c}").alias(c) for c in cols], "versions")
            .select("fid", *ATTRIBUTE_NAMES, "file_name", "line_no", "versions"))


def late_event_report(spark: SparkSession, folder: str, box=DEFAULT_BOX) -> DataFrame:
    """Accepted lines per file day and lag (file day minus event day)."""
    flagged = box_flag(lines_of(spark, folder), box)
    conv = accepted(convert_lines(flagged, keep=("file_name", "in_box")))
    lag = F.datediff(file_day_of("file_name"), F.to_date("dtg"))
    return (conv.select(file_day_of("file_name").alias("file_day"), lag.cast("int").alias("lag_days"),
                        "in_box")
            .groupBy("file_day", "lag_days")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_if(F.col("in_box")).alias("in_box")))


def field_fill_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per file day and field 1..42: lines, empty count, distinct non-empty values.

    Values are deduplicated per (day, field, value) with partial aggregation
    before the per-field totals; the 42 fields come from ``sequence`` on the
    small per-day line counts, so every field appears even when always empty.
    """
    lines = lines_of(spark, folder).select(file_day_of("file_name").alias("file_day"), "line")
    trimmed = F.transform(F.slice(split_fields("line"), 1, EXPORT_FIELDS),
                          lambda v: F.nullif(F.trim(v), F.lit("")))
    values = (lines.select("file_day", F.posexplode(trimmed).alias("pos", "value"))
              .where(F.col("value").isNotNull())
              .groupBy("file_day", "pos", "value").agg(F.count(F.lit(1)).alias("n"))
              .groupBy("file_day", "pos")
              .agg(F.sum("n").alias("filled"), F.count(F.lit(1)).alias("distinct_values")))
    per_day = lines.groupBy("file_day").agg(F.count(F.lit(1)).alias("lines"))
    grid = per_day.select("file_day", "lines",
                          F.explode(F.sequence(F.lit(0), F.lit(EXPORT_FIELDS - 1))).alias("pos"))
    return (grid.join(values, ["file_day", "pos"], "left")
            .select("file_day", (F.col("pos") + 1).cast("int").alias("field"), "lines",
                    (F.col("lines") - F.coalesce("filled", F.lit(0))).alias("empty"),
                    F.coalesce("distinct_values", F.lit(0)).cast("long").alias("distinct_values")))


def root_code_day_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stored in-box events per root code and event day, with average tone."""
    staged = classify_lines(lines_of(spark, folder)).where(F.col("outcome") == "stored")
    return (staged.groupBy("eventRootCode", F.to_date("dtg").alias("day"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_distinct("globalEventId").alias("distinct_events"),
                 F.avg("avgTone").alias("avg_tone")))


def event_version_history(spark: SparkSession, folder: str, history: str | None = None) -> DataFrame:
    """Every version of each event with the days it was current, kept as a table.

    The earlier half of the lines starts the history and the later file days are added
    to it, as a daily job would."""
    history = history or new_run_dir(spark, "event-history")
    lines = export_lines(spark, folder)
    day = F.unix_date(file_day_of("file_name"))
    middle = lines.agg(F.percentile_approx(day, 0.5)).first()[0]
    if middle is not None:
        add_to_history(lines.where(day <= middle), history)
        add_to_history(lines.where(day > middle), history)
    return read_history(spark, history)


def actor_network_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Actors by their weight in the network of who acts on whom, over the last version of each event."""
    return actor_ranks(latest_event_versions(spark, folder).select("actor1Code", "actor2Code"))
