"""How the text operators pass tables on: between steps as files in the shared
work folder, between Spark and Python in small batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.session import fresh_dir


def written(df: DataFrame, label: str) -> DataFrame:
    """df written once as Parquet in the shared folder and read back, so that
    later passes, and retries after a lost executor, start from the files."""
    spark = df.sparkSession
    path = fresh_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small_batches(spark: SparkSession, rows: int = 500) -> None:
    """Pass at most this many rows at a time between Spark and Python from now
    on in this session. Spark's default is made for short rows; ten thousand
    whole texts can fill the memory that workers have."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= rows:
        spark.conf.set(name, str(rows))


def hashed_sample(df: DataFrame, column: str, rows: int) -> list[str]:
    """At most ``rows`` different texts of a column, those with the smallest
    hashes, in that order. Only hashes are compared; then the chosen texts are
    fetched, so no more text than that leaves the tasks that read it."""
    texts = df.where(F.col(column).isNotNull()).select(F.col(column).alias("text"), F.xxhash64(column).alias("hash"))
    chosen = [row[0] for row in texts.select("hash").distinct().orderBy("hash").limit(rows).collect()]
    found = texts.where(F.col("hash").isin(chosen)).groupBy("hash").agg(F.min("text").alias("text")).collect() if chosen else []
    return [row["text"] for row in sorted(found)]
