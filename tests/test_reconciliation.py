"""Reconciling the flight-status feed with the on-time records, on messages and
records built here (all made up for the test)."""

import datetime as dt
import os
import tempfile

import duckdb
from pyspark.sql import functions as F

from contrail.operators.cleaning import FLIGHT_COLUMNS, FLIGHT_INT_COLUMNS
from contrail.plans.feed import feed_record_reconciliation
from contrail.plans.oracles import oracle_sql
from tests.frames import assert_same_rows, spark_rows

REPORTS = ("report_id long, flight_id long, source string, status string, received_at timestamp, "
           "event_time timestamp, flight_date date, carrier string, flight_num int, origin string, "
           "dest string, sched_dep timestamp, dep_delay int, arr_delay int, remarks string")

RECORDS = ("Year int, Month int, DayofMonth int, UniqueCarrier string, FlightNum int, Origin string, "
           "Dest string, CRSDepTime int, DepDelay string, ArrDelay string, Cancelled int, Diverted int")

DAY = dt.date(2008, 1, 5)


def _msg(report_id, flight_id, status, minute, num, dep=None, arr=None, dest="LAX", day=DAY, origin="ORD"):
    at = dt.datetime(day.year, day.month, day.day, 12, minute)
    return (report_id, flight_id, "gate", status, at, at, day, "AA", num, origin, dest,
            dt.datetime(day.year, day.month, day.day, 11, 0), dep, arr, None)


def _rec(num, dep, arr, cancelled=0, diverted=0, origin="ORD", dest="LAX", ymd=(2008, 1, 5)):
    return (*ymd, "AA", num, origin, dest, 1100, dep, arr, cancelled, diverted)


def _frames(spark):
    messages = [
        _msg(1, 1, "DEPARTED", 1, 100, dep=5),
        _msg(2, 1, "ARRIVED", 2, 100, dep=5, arr=10),
        _msg(2, 1, "ARRIVED", 2, 100, dep=5, arr=10),          # resent copy
        _msg(3, 2, "ARRIVED", 1, 101, dep=5, arr=20),
        _msg(4, 2, "ARRIVED", 9, 101, dep=5, arr=30),           # revised arrival
        _msg(5, 3, "CANCELLED", 1, 102),
        _msg(6, 4, "DEPARTED", 1, 103, dep=7),
        _msg(7, 5, "ARRIVED", 1, 104, dep=2, arr=12),
        _msg(8, 6, "ARRIVED", 1, 105, dep=0, arr=4),
        _msg(9, 7, "ARRIVED", 1, 106, dep=0, arr=0, day=dt.date(2007, 3, 2)),
        _msg(10, 8, "DIVERTED", 1, 107, dep=5),
        _msg(11, 9, "ARRIVED", 1, 108, dep=1, arr=1, dest="LAX"),
        _msg(12, 10, "ARRIVED", 1, 109, dep=1, arr=1),
        _msg(13, 11, "ARRIVED", 1, 110, dep=12, arr=1, origin="ord"),
    ]
    records = [
        _rec(100, "5", "10"),
        _rec(101, "5", "25", origin="ord "),
        _rec(102, "3", "4"),
        _rec(103, "NA", "NA", cancelled=1),
        _rec(104, "2", "NA"),
        _rec(105, "0", "4"),
        _rec(105, "0", "6"),                                    # second, differing version
        _rec(106, "0", "0", ymd=(2007, 2, 30)),                 # impossible date
        _rec(107, "5", "9"),
        _rec(108, "1", "1", dest="SFO"),
        _rec(110, "12.0", "1"),
    ]
    return spark.createDataFrame(messages, REPORTS), spark.createDataFrame(records, RECORDS)


def test_reconciliation_job_runs_on_tables(spark, sf001, odd):
    for tables in (sf001, odd):
        df = feed_record_reconciliation(spark, tables)
        assert "disagreements" in df.columns
        df.count()


def _full_records(spark, records):
    """The built records widened to all raw columns, with exact repeats and a
    version that differs only in a column the job does not compare."""
    short = records.columns
    filler = {c: (F.lit(0) if c in FLIGHT_INT_COLUMNS else F.lit("NA")) for c in FLIGHT_COLUMNS if c not in short}
    wide = records.select(*[F.col(c) if c in short else filler[c].alias(c) for c in FLIGHT_COLUMNS])
    other_taxi = wide.where("FlightNum = 101").withColumn("TaxiIn", F.lit("7"))
    return wide.unionByName(wide.where("FlightNum IN (102, 105)")).unionByName(other_taxi)


def test_reconciliation_matches_reference_sql(spark):
    reports, records = _frames(spark)
    tables = tempfile.mkdtemp(prefix="contrail-reconcile-")
    reports.write.parquet(os.path.join(tables, "delay_reports.parquet"))
    _full_records(spark, records).write.parquet(os.path.join(tables, "flight_rows.parquet"))

    actual = spark_rows(feed_record_reconciliation(spark, tables)
                        .withColumn("disagreements", F.concat_ws(",", "disagreements")))
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("delay_reports", "flight_rows"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables, t)}.parquet')")
    expected = con.execute("SELECT * REPLACE (array_to_string(disagreements, ',') AS disagreements) FROM ("
                           + oracle_sql("feed_record_reconciliation") + ")").df()
    assert len(actual) == 7
    assert_same_rows(actual, expected)
