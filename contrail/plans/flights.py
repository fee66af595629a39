"""Jobs over the raw on-time records: repeats, quality checks and delay
statistics. Each reads ``flight_rows`` (and a reference table where needed)
from ``tables_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions import day_of_year
from contrail.operators import delays, quality
from contrail.operators.connections import missed_connections as count_missed
from contrail.operators.history import disruption_days
from contrail.operators.network import transfer_airports
from contrail.operators.cleaning import FLIGHT_COLUMNS
from contrail.operators.profiling import approx_distinct_counts, distinct_counts
from contrail.session import fresh_dir, read_table, shared_table, small_tasks


def raw_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "flight_rows")


def distinct_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct raw records with their number of copies.

    Removing repeats shuffles every column of the raw table, so it is done once
    per session and kept as a work table; the statistics jobs then read only
    the columns they aggregate from it.
    """
    raw = raw_flights(spark, tables_dir)
    return shared_table(spark, "distinct-flight-records", raw, lambda: quality.distinct_records(raw))


def flight_record_dedup(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Remove exact repeats: one row per distinct record with ``copies``.

    The result is written as a Parquet table (under the session's work folder
    unless ``out_dir`` is given) and returned as read back from it, so later
    jobs can start from the deduplicated table instead of the raw one.
    """
    out = out_dir or fresh_dir(spark, "flight-records-dedup")
    raw = raw_flights(spark, tables_dir)
    with small_tasks(spark, raw.count()):
        quality.distinct_records(raw).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def flight_identity_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.identity_conflicts(distinct_flights(spark, tables_dir))


def carrier_delay_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delays.carrier_summary(distinct_flights(spark, tables_dir), read_table(spark, tables_dir, "carriers"))


def origin_hour_delay_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delays.origin_hour_profile(distinct_flights(spark, tables_dir))


def route_delay_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delays.route_stats(distinct_flights(spark, tables_dir))


def monthly_cancellation_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delays.monthly_cancellations(distinct_flights(spark, tables_dir))


def delay_cause_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delays.cause_totals(distinct_flights(spark, tables_dir))


def state_delay_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delays.state_summary(distinct_flights(spark, tables_dir), read_table(spark, tables_dir, "airports"))


def plane_age_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delays.plane_age_delays(distinct_flights(spark, tables_dir), read_table(spark, tables_dir, "planes"))


def tail_turnaround_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (delays.tail_turnarounds(distinct_flights(spark, tables_dir), read_table(spark, tables_dir, "planes"))
            .drop("carrier"))


def delay_propagation_by_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often an aircraft's late arrival is followed by a late departure on
    its next leg, per carrier, against legs that follow an on-time arrival."""
    legs = delays.tail_turnarounds(distinct_flights(spark, tables_dir), read_table(spark, tables_dir, "planes"))
    return delays.delay_propagation(legs)


def hub_delay_propagation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival airport and scheduled hour: the late-aircraft share of the
    arriving delay minutes, and the departure delay of the same aircraft's
    next leg out of that airport."""
    return delays.hub_propagation(distinct_flights(spark, tables_dir), read_table(spark, tables_dir, "planes"))


def airport_carrier_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per origin airport: departures, carriers, the leading carrier's share
    and the Herfindahl-Hirschman index of carrier shares."""
    return delays.carrier_concentration(distinct_flights(spark, tables_dir))


def daily_airport_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delays.airport_movements(distinct_flights(spark, tables_dir))


def busiest_routes_top20(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delays.busiest_routes(distinct_flights(spark, tables_dir), 20)


def exact_delay_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delays.exact_percentiles(distinct_flights(spark, tables_dir))


def carrier_month_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delays.carrier_month_rank(distinct_flights(spark, tables_dir))


def day_of_year_mapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day of year of every (Year, Month, DayofMonth) present, with row counts."""
    raw = read_table(spark, tables_dir, "flight_rows", ["Year", "Month", "DayofMonth"])
    return (raw.groupBy("Year", "Month", "DayofMonth").agg(F.count(F.lit(1)).alias("n_rows"))
            .select("Year", "Month", "DayofMonth",
                    day_of_year("Year", "Month", "DayofMonth").alias("DayOfYear"), "n_rows"))


def unknown_airport_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_table(spark, tables_dir, "flight_rows", ["Origin", "Dest"])
    return quality.unknown_airport_codes(raw, read_table(spark, tables_dir, "airports"))


def unknown_tail_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_table(spark, tables_dir, "flight_rows", ["TailNum"])
    return quality.unknown_tail_numbers(raw, read_table(spark, tables_dir, "planes"))


def flight_record_validation(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate raw records, write clean and quarantined rows, count reasons.

    Validation runs once per distinct record (``copies`` keeps the weight) and
    the checked records are written once, the clean ones under
    ``<out>/outcome=clean`` and the failing ones, with their reasons, under
    ``<out>/outcome=quarantine``; the returned table counts rows per reason
    from the written records.
    """
    out = out_dir or fresh_dir(spark, "flight-record-validation")
    records = distinct_flights(spark, tables_dir)
    checked = quality.with_reasons(records, read_table(spark, tables_dir, "airports"))
    with small_tasks(spark, records.count()):
        quality.write_checked(checked, out, "clean")
    return quality.reason_counts(spark.read.parquet(out))


def distinct_counts_per_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_counts(raw_flights(spark, tables_dir), FLIGHT_COLUMNS)


def approx_distinct_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_counts(raw_flights(spark, tables_dir), FLIGHT_COLUMNS)


def missed_connections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where passengers miss their next flight: connections per transfer
    airport and how many of them delays broke."""
    return count_missed(distinct_flights(spark, tables_dir))


def airport_disruption_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which an airport ran worse than in the four weeks before, as
    storms, strikes and outages make it."""
    return disruption_days(distinct_flights(spark, tables_dir))


def critical_transfer_airports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where would a closure hurt the network most? Airport pairs that each
    airport alone connects with one stop, by month."""
    return transfer_airports(raw_flights(spark, tables_dir))
