"""Ingest jobs over a folder of daily export files."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmap.functions.sql import register_spatial_functions
from eventmap.operators.convert import accepted, convert_lines, in_box
from eventmap.operators.ingest import IngestResult, ingest_lines, quarantine_path_of
from eventmap.operators.views import sql_over_view
from eventmap.schema import DEFAULT_BOX, EXPORT_FIELDS, FEATURE_COLUMNS
from eventmap.session import new_run_dir, path_exists
from eventmap.sources import export_files as ef
from eventmap.sources import store as fstore
from eventmap.sources.summaries import rolling_distinct_events, summarise_loads

FEATURE_NAME = "events"

# The spatial query of the flagship, as SQL text over the reloaded store.
STORE_BUFFER_SQL = """
SELECT globalEventId, dtg, actor1Name, actor2Name, st_bufferPoint(geom, 100) AS geom
FROM points
"""


def prefilter(lines: DataFrame, sql: str, view: str = "raw_data") -> DataFrame:
    """Run user-edited SQL over the raw lines before conversion.

    The view holds file_name, line_no, line and the positional text columns
    _c0.._c41.  The SQL may drop rows but must keep file_name, line_no and
    line (``SELECT *`` does); otherwise the lines could not be converted or
    traced to their files, so a ValueError is raised.
    """
    raw = lines.select("*", *ef.export_fields("line"))
    out = sql_over_view(raw, sql, view)
    needed = ["file_name", "line", *[c for c in ("line_no", *ef.SPLIT_KEYS)
                                     if c in lines.columns]]
    missing = [c for c in needed if c not in out.columns]
    if missing:
        raise ValueError(f"ingest SQL must keep columns {missing} (SELECT * keeps them)")
    return out.select(*lines.columns)


def ingest_days(spark: SparkSession, export_root: str, store_root: str,
                start: dt.date | str, end: dt.date | str, name: str = FEATURE_NAME,
                box=DEFAULT_BOX, bits: int = 4, replace: bool = False,
                sql: str | None = None) -> IngestResult:
    """Ingest the export files of the days start..end (inclusive) into a store.

    Fails when a day has no file.  ``replace=True`` replaces only the loads
    of these days in an existing store.  ``sql`` optionally filters the raw
    lines first (see :func:`prefilter`); the strict box test still applies.
    """
    globs = ef.day_globs(spark, export_root, start, end)
    if sql:
        # Lines are numbered before the SQL may drop some: numbering counts
        # the lines of each file split, so it must see all of them.  This
        # reads the text twice; without SQL it is read once and numbered
        # from the staging table.
        lines = prefilter(ef.scan_lines(spark, globs), sql)
    else:
        lines = ef.scan_lines_unnumbered(spark, globs)
    return ingest_lines(lines, new_run_dir(spark, "staging"), store_root, name, box=box,
                        bits=bits, replace=replace, load_ids=load_ids_of(start, end))


def load_ids_of(start: dt.date | str, end: dt.date | str) -> list[str]:
    """The loads of the file days start..end, both inclusive."""
    first, last = dt.date.fromisoformat(str(start)), dt.date.fromisoformat(str(end))
    return [f"{first + dt.timedelta(days=i):%Y%m%d}" for i in range((last - first).days + 1)]


def ingest_feature_type(spark: SparkSession, export_root: str, name: str, attributes: Sequence[tuple],
                        box: tuple[float, float, float, float], sql: str,
                        store_root: str | None = None, bits: int = 4) -> DataFrame:
    """Ingest all export files as the user's own feature type and read it back.

    Lines strictly inside ``box`` become the view ``raw_data`` with the text fields
    _c0.._c41.  ``sql`` may drop rows and change fields but must keep all columns.
    What it returns is the record that is converted, by ``attributes`` (see
    :func:`eventmap.operators.convert.convert_lines`; the date must be named dtg and
    the point geom), and hashed into ``fid``.  Rejected records go to the
    quarantine folder beside the store.
    """
    store_root = store_root or new_run_dir(spark, "store")
    lines = in_box(ef.scan_lines(spark, f"{export_root.rstrip('/')}/*"), box)
    edited = sql_over_view(lines.select("file_name", "line_no", *ef.export_fields("line")), sql, "raw_data")
    fields = [F.coalesce(F.col(f"_c{i}"), F.lit("")) for i in range(EXPORT_FIELDS)]
    records = edited.select("file_name", "line_no", F.concat_ws("\t", *fields).alias("line"))
    staging = new_run_dir(spark, "staging")
    convert_lines(records, keep=("file_name", "line_no", "line"), attributes=attributes).write.parquet(staging)
    staged = spark.read.parquet(staging)
    fstore.write_features(accepted(staged).drop("file_name", "line_no", "line"), store_root, name, bits=bits)
    (staged.where(F.col("reject_reason").isNotNull())
     .select("file_name", "line_no", F.col("reject_reason").alias("reason"), "line")
     .write.mode("overwrite").parquet(quarantine_path_of(store_root, name)))
    return fstore.read_features(spark, store_root, name)


def ingest_daily_events(spark: SparkSession, export_root: str, start="2024-01-01",
                        end="2024-01-30", store_root: str | None = None,
                        name: str = FEATURE_NAME) -> DataFrame:
    """Ingest every day of a range into a new store and read it back.

    Columns: fid, the 27 attributes, day and z2 (4-bit cell).
    """
    store_root = store_root or new_run_dir(spark, "store")
    ingest_days(spark, export_root, store_root, start, end, name=name)
    return fstore.read_features(spark, store_root, name, keep_layout=True).select(
        *FEATURE_COLUMNS, "day", "z2")


def ingest_and_buffer(spark: SparkSession, export_root: str, start="2024-01-01",
                      end="2024-01-02", metres: float = 100.0,
                      store_root: str | None = None, name: str = FEATURE_NAME) -> DataFrame:
    """Ingest the files of a few days into a new store, reload it by root and
    name, and buffer every stored point with spatial SQL."""
    store_root = store_root or new_run_dir(spark, "store")
    ingest_days(spark, export_root, store_root, start, end, name=name)
    points = fstore.read_features(spark, store_root, name)
    return buffer_query_sql(points, metres)


def buffer_query_sql(points: DataFrame, metres: float = 100.0) -> DataFrame:
    """The store buffer query as SQL text over a view named ``points``."""
    spark = points.sparkSession
    register_spatial_functions(spark)
    points.createOrReplaceTempView("points")
    sql = STORE_BUFFER_SQL if metres == 100.0 else STORE_BUFFER_SQL.replace(
        "st_bufferPoint(geom, 100)", f"st_bufferPoint(geom, {float(metres)!r}D)")
    return spark.sql(sql)


def scan_export_files(spark: SparkSession, export_root: str) -> DataFrame:
    """All export files as 42 positional text columns with file and line."""
    return ef.scan_export_files(spark, f"{export_root.rstrip('/')}/*")


def scan_date_range(spark: SparkSession, export_root: str, start="2024-01-08",
                    end="2024-01-14") -> DataFrame:
    return ef.scan_date_range(spark, export_root, start, end)


def incremental_ingest(spark: SparkSession, export_root: str, store_root: str,
                       start="2024-01-01", end="2024-01-30",
                       name: str = FEATURE_NAME) -> DataFrame:
    """Replace the loads of the file days start..end in an existing store and
    return the whole store afterwards (fid, attributes, load_id)."""
    ingest_days(spark, export_root, store_root, start, end, name=name, replace=True)
    return fstore.read_features(spark, store_root, name)


def ingest_with_event_counts(spark: SparkSession, export_root: str, store_root: str, summaries: str,
                             start="2024-01-01", end="2024-01-30", name: str = FEATURE_NAME) -> DataFrame:
    """Replace the loads of the file days start..end, and return the rolling counts of distinct
    events afterwards.  Summaries of the whole store are made if there are none yet;
    otherwise only those of the replaced loads are.  A run that fails is made good by
    running it again."""
    if not path_exists(spark, summaries):
        summarise_loads(fstore.read_features(spark, store_root, name), summaries)
    ingest_days(spark, export_root, store_root, start, end, name=name, replace=True)
    summarise_loads(fstore.read_features(spark, store_root, name), summaries, load_ids_of(start, end))
    return rolling_distinct_events(spark, summaries)


def store_reconciliation(spark: SparkSession, export_root: str, store_root: str,
                         name: str = FEATURE_NAME) -> DataFrame:
    """Compare a store built by overlapping loads with its source files.

    Per file day: accepted source lines, store rows of that load, and the
    occurrences missing from or extra in the store, matched by fid as
    multisets (counts per fid compared with a full outer join, so no pairs
    are formed).
    """
    # Matching is by fid, so lines need no numbers: the text is read once.
    lines = ef.scan_lines_unnumbered(spark, f"{export_root.rstrip('/')}/*")
    from eventmap.operators.ingest import classify_lines
    src = (classify_lines(lines).where(F.col("outcome") == "stored")
           .groupBy("file_day", "fid").agg(F.count(F.lit(1)).alias("s")))
    st = (fstore.read_features(spark, store_root, name)
          .select(F.to_date("load_id", "yyyyMMdd").alias("file_day"), "fid")
          .groupBy("file_day", "fid").agg(F.count(F.lit(1)).alias("t")))
    days = lines.select(F.try_to_date(F.substring("file_name", 1, 8), "yyyyMMdd")
                        .alias("file_day")).distinct()
    both = src.join(st, ["file_day", "fid"], "full_outer").select(
        "file_day", F.coalesce("s", F.lit(0)).alias("s"), F.coalesce("t", F.lit(0)).alias("t"))
    per_day = both.groupBy("file_day").agg(
        F.sum("s").alias("source_rows"), F.sum("t").alias("store_rows"),
        F.sum(F.greatest(F.col("s") - F.col("t"), F.lit(0))).alias("missing"),
        F.sum(F.greatest(F.col("t") - F.col("s"), F.lit(0))).alias("extra"))
    return (days.join(per_day, "file_day", "left")
            .select("file_day",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                      for c in ("source_rows", "store_rows", "missing", "extra")]))


def export_to_feature_topic(spark: SparkSession, export_root: str, topic: str,
                            quarantine: str) -> DataFrame:
    """Ingest all export files into a feature topic keyed by fid with JSON values.

    In-box lines are converted once into a staging table; rejects go to the
    quarantine folder and every accepted line becomes one message.  The
    topic is read back from the earliest offset and parsed.
    """
    from eventmap.operators.ingest import classify_lines
    from eventmap.sources import topics
    from eventmap.streaming import features as FS

    # The text is read once; rejected lines are numbered from the staged
    # split keys.
    lines = ef.scan_lines_unnumbered(spark, f"{export_root.rstrip('/')}/*")
    staging = new_run_dir(spark, "staging")
    classify_lines(lines).write.mode("overwrite").parquet(staging)
    staged = spark.read.parquet(staging)
    (ef.number_lines(staged).where(F.col("outcome").startswith("bad_"))
        .select("file_name", "line_no", F.col("outcome").alias("reason"), "line")
        .write.mode("overwrite").parquet(quarantine))
    stored = staged.where(F.col("outcome") == "stored").select(*FEATURE_COLUMNS)
    topics.publish(FS.feature_messages_of(stored), topic, 0, "event-features")
    return FS.typed_features(topics.read_topic(spark, topic))


def publish_store_changes(spark: SparkSession, export_root: str, store_root: str, topic: str,
                          published: str, start="2024-01-01", end="2024-01-30",
                          name: str = FEATURE_NAME) -> DataFrame:
    """Replace the loads of the file days start..end, publish what that adds to the store or removes
    from it, and read the topic back.

    ``published`` keeps the fids that readers of the topic hold: at first those of the store before
    the ingest.  It changes only after a publish, so a run that ends early is made good by running
    it again; readers may then get some messages twice, which changes nothing for them.
    """
    from eventmap.sources import topics
    from eventmap.streaming import changes

    if not path_exists(spark, f"{published}/_versions"):
        changes.keep_fids(fstore.read_features(spark, store_root, name), published)
    store = incremental_ingest(spark, export_root, store_root, start, end, name)
    messages = changes.change_messages(changes.kept_fids(spark, published), store)
    topics.publish(messages, topic, topics.next_publish(spark, topic), "event-features")
    changes.keep_fids(store, published)
    return changes.typed_changes(topics.read_topic(spark, topic))
