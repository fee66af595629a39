"""Incremental ingestion of on-time CSV files as they arrive.

The file source lists the watched folder on every trigger and records in its
checkpoint which files each batch holds, so every file is processed by
exactly one batch, also across restarts, and a file name seen before is not
taken again. Each batch is staged under ``Year=<y>/batch_id=<n>`` with a
dynamic partition overwrite: replaying a batch after a crash replaces its own
partial output instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.sources.csv_files import (
    STAGED_COLUMNS,
    classify_lines,
    number_scanned_lines,
    parse_flight_fields,
    root_path,
    write_staged,
)
from contrail.streaming.jobs import EVERY_FILE


def ingest_flight_files(spark: SparkSession, source: str, dest: str, checkpoint: str,
                        quarantine: str | None = None, max_files: int | None = None) -> DataFrame:
    """Stage the files now present under ``source`` (a folder or glob) that no
    earlier run has taken, then stop; call again to pick up later files.
    Returns the staged table as read back."""
    root = root_path(source)
    quarantine = quarantine or dest.rstrip("/") + "_quarantine"
    reader = spark.readStream.format("text").option("maxFileAge", EVERY_FILE)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    stream = reader.load(source).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block_start"),
    )

    def stage(batch: DataFrame, batch_id: int) -> None:
        scanned = batch.withColumn("row_id", F.monotonically_increasing_id())
        classified = classify_lines(number_scanned_lines(scanned, root)).withColumn(
            "batch_id", F.lit(batch_id).cast("long"))
        classified = classified.persist()
        try:
            bad = (classified.where(F.col("kind") == "malformed")
                   .select("file_name", "line_no", "field_count", "line", "batch_id"))
            write_staged(bad, quarantine, ("batch_id",))
            staged = parse_flight_fields(classified).withColumn("batch_id", F.lit(batch_id).cast("long"))
            write_staged(staged, dest, ("Year", "batch_id"))
        finally:
            classified.unpersist()

    q = (stream.writeStream.foreachBatch(stage)
         .option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return read_ingested(spark, dest)


def read_ingested(spark: SparkSession, dest: str) -> DataFrame:
    return spark.read.parquet(dest).select(*STAGED_COLUMNS)
