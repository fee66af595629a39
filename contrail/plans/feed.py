"""Jobs over the flight-status feed (``delay_reports``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators import feed
from contrail.operators.delays import approx_quantiles
from contrail.operators.quality import write_checked
from contrail.plans.flights import distinct_flights
from contrail.session import fresh_dir, read_table
from contrail.sources.status_store import read_status, upsert_messages


def reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "delay_reports")


def delay_report_current_status(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Upsert the feed into the durable current-status store and return the
    table. Upserting the same input again leaves the store unchanged."""
    store = store or fresh_dir(spark, "delay-status")
    upsert_messages(spark, reports(spark, tables_dir), store)
    return read_status(spark, store)


def arrival_delay_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.arrival_revisions(reports(spark, tables_dir))


def flight_block_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.block_times(reports(spark, tables_dir))


def delay_report_validation(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check every distinct message against the feed's rules and write them
    once: messages that pass under ``<out>/outcome=valid``, the others with
    their reasons under ``<out>/outcome=quarantine``. The result lists
    (report_id, reason) pairs, read back from the quarantine partition only."""
    out = out_dir or fresh_dir(spark, "delay-report-validation")
    checked = feed.with_message_reasons(feed.distinct_messages(reports(spark, tables_dir)))
    write_checked(checked, out, "valid")
    return feed.message_reasons(spark.read.parquet(out).where(F.col("outcome") == "quarantine"))


def feed_record_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each feed flight's final state next to its on-time record, for the
    flights where the two disagree (see :func:`feed.reconcile_with_records`).
    The feed is reduced to one current row per flight and the records to
    distinct rows before the join."""
    status = feed.current_status(reports(spark, tables_dir))
    return feed.reconcile_with_records(status, distinct_flights(spark, tables_dir))


def late_report_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.late_audit(reports(spark, tables_dir))


def feed_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    msgs = feed.distinct_messages(reports(spark, tables_dir)).select("source", feed.lag_seconds().alias("lag"))
    return approx_quantiles(msgs, "source", "lag", (0.5, 0.99))
