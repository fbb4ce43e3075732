"""The daily ingest as a stream over a folder where export files arrive.

Two queries read the folder, each with its own checkpoint of processed
files, so a stop and restart neither loses nor repeats a file:

* the store query box-filters and converts lines and appends the accepted
  features to the store through Spark's exactly-once file sink, partitioned
  by day and cell;
* the quarantine query numbers each micro-batch's lines per file and writes
  rejected in-box lines to ``quarantine/seq=<batch>`` (replaced on retry).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmap.operators.ingest import classify_lines
from eventmap.schema import DEFAULT_BOX, FEATURE_COLUMNS
from eventmap.sources import store as fstore
from eventmap.sources.export_files import number_lines
from eventmap.streaming.runner import await_all, start_available


def _watch(spark: SparkSession, folder: str, max_files_per_trigger: int) -> DataFrame:
    return (spark.readStream.option("lineSep", "\n")
            .option("maxFilesPerTrigger", max_files_per_trigger).text(folder)
            .select(F.col("value").alias("line"),
                    F.col("_metadata.file_name").alias("file_name"),
                    F.col("_metadata.file_path").alias("_path"),
                    F.col("_metadata.file_block_start").alias("_block")))


def _number_lines(batch: DataFrame) -> DataFrame:
    """file_name, line_no, line of a micro-batch of whole files."""
    return number_lines(batch.withColumn("_row", F.monotonically_increasing_id()))


def run_stream_ingest(spark: SparkSession, folder: str, store_root: str, name: str,
                      checkpoint: str, box=DEFAULT_BOX, bits: int = 4,
                      max_files_per_trigger: int = 1) -> None:
    """Process every file now in ``folder``; call again as more files arrive."""
    base = fstore.store_path(store_root, name)

    lines = _watch(spark, folder, max_files_per_trigger).withColumn(
        "line_no", F.lit(None).cast("long"))
    staged = classify_lines(lines, box).where(F.col("outcome") == "stored")
    rows = fstore.with_layout(staged.select(*FEATURE_COLUMNS), bits)
    store_query = start_available(rows, f"{checkpoint}/store", sink_path=base,
                                  partition_by=["day", "z2"])

    def quarantine(batch: DataFrame, batch_id: int) -> None:
        rejected = (classify_lines(_number_lines(batch), box)
                    .where(F.col("outcome").startswith("bad_"))
                    .select("file_name", "line_no", F.col("outcome").alias("reason"), "line"))
        rejected.write.mode("overwrite").parquet(f"{base}.quarantine/seq={batch_id:07d}")

    side_query = start_available(_watch(spark, folder, max_files_per_trigger),
                                 f"{checkpoint}/quarantine", foreach_batch=quarantine)
    await_all(store_query, side_query)


def read_stream_store(spark: SparkSession, store_root: str, name: str) -> DataFrame:
    """The stream-built store: fid, the 27 attributes, day and z2."""
    base = fstore.store_path(store_root, name)
    df = spark.read.parquet(base)
    return df.select(*FEATURE_COLUMNS, F.col("day").cast("date"), F.col("z2").cast("int"))
