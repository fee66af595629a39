"""Data-quality operators for raw on-time records: exact-repeat removal,
conflicting versions of one flight, per-row validation with quarantine
reasons, and codes missing from the reference tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions import calendar_date, is_integer_text, tidy_code
from contrail.operators.cleaning import FLIGHT_COLUMNS
from contrail.operators.joins import broadcast_if_bounded

# Text columns that hold minutes or hhmm times and must be 'NA' or an integer.
MINUTE_TEXT_COLUMNS = (
    "DepTime", "ArrTime", "ActualElapsedTime", "CRSElapsedTime", "AirTime", "ArrDelay",
    "DepDelay", "TaxiIn", "TaxiOut", "CarrierDelay", "WeatherDelay", "NASDelay",
    "SecurityDelay", "LateAircraftDelay",
)

VALIDATION_REASONS = ("bad_date", "unparsed_number", "unknown_airport", "untidy_code")

# Identity of a scheduled flight: date, carrier, number, origin, scheduled time.
FLIGHT_IDENTITY = ("Year", "Month", "DayofMonth", "carrier", "FlightNum", "origin", "CRSDepTime")


def distinct_records(raw: DataFrame, columns=FLIGHT_COLUMNS) -> DataFrame:
    """One row per distinct record over ``columns`` with ``copies``, how often
    it occurs. Values compare exactly and two NULLs are equal. Partial
    aggregation merges repeats map-side, so even a record repeated across a
    third of the table reaches the reducers as one row per partition."""
    return raw.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))


def identity_conflicts(records: DataFrame) -> DataFrame:
    """Scheduled flights present as two or more distinct records.

    ``records`` holds distinct rows (see :func:`distinct_records`); carrier and
    origin are compared trimmed and upper-cased.
    """
    return (records
            .select("Year", "Month", "DayofMonth",
                    tidy_code("UniqueCarrier").alias("carrier"), "FlightNum",
                    tidy_code("Origin").alias("origin"), "CRSDepTime")
            .groupBy(*FLIGHT_IDENTITY)
            .agg(F.count(F.lit(1)).alias("n_versions"))
            .where(F.col("n_versions") >= 2))


def with_reasons(raw: DataFrame, airports: DataFrame) -> DataFrame:
    """Append ``reasons``, the array of validation failures of each row.

    'bad_date': Year-Month-DayofMonth is not a real date; 'unparsed_number': a
    minutes or hhmm text column holds something other than 'NA' or an integer;
    'unknown_airport': Origin or Dest (trimmed, upper-cased) is not an airport
    code; 'untidy_code': Origin or Dest is not already trimmed and upper-cased.
    The airport list is a small reference table and is broadcast once its size
    is checked.
    """
    codes = broadcast_if_bounded(airports.select(F.col("iata").alias("__code")).distinct())
    df = (raw
          .withColumn("__o", tidy_code("Origin"))
          .withColumn("__d", tidy_code("Dest")))
    known_o = codes.select(F.col("__code").alias("__o"), F.lit(True).alias("__o_known"))
    known_d = codes.select(F.col("__code").alias("__d"), F.lit(True).alias("__d_known"))
    df = df.join(known_o, "__o", "left").join(known_d, "__d", "left")
    bad_number = F.lit(False)
    for c in MINUTE_TEXT_COLUMNS:
        v = F.col(c)
        bad_number = bad_number | F.coalesce(~((v == "NA") | is_integer_text(v)), F.lit(False))
    checks = [
        ("bad_date", calendar_date("Year", "Month", "DayofMonth").isNull()),
        ("unparsed_number", bad_number),
        ("unknown_airport", F.col("__o_known").isNull() | F.col("__d_known").isNull()),
        ("untidy_code", F.coalesce((F.col("Origin") != F.col("__o")) | (F.col("Dest") != F.col("__d")),
                                   F.lit(False))),
    ]
    reasons = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]),
        lambda r: r.isNotNull(),
    )
    return df.withColumn("reasons", reasons).drop("__o", "__d", "__o_known", "__d_known")


def write_checked(checked: DataFrame, out: str, passed: str) -> None:
    """Write validated rows in one pass, split by outcome: rows without a
    reason under ``<out>/outcome=<passed>``, the others, with their reasons,
    under ``<out>/outcome=quarantine``. Readers of one side prune the other
    by partition."""
    outcome = F.when(F.size("reasons") == 0, F.lit(passed)).otherwise(F.lit("quarantine"))
    checked.withColumn("outcome", outcome).write.mode("overwrite").partitionBy("outcome").parquet(out)


def reason_counts(validated: DataFrame, spark=None) -> DataFrame:
    """(reason, n_rows) over rows carrying ``reasons`` and ``copies``.

    Each reason counts the rows that fail it; 'valid' counts rows without any
    reason and 'repeated' the extra copies of repeated rows. Every reason is
    listed, with 0 when no row has it.
    """
    spark = spark or validated.sparkSession
    rows = F.col("copies")
    exploded = (validated
                .select(F.explode(F.when(F.size("reasons") == 0, F.array(F.lit("valid")))
                                  .otherwise(F.col("reasons"))).alias("reason"), rows)
                .groupBy("reason").agg(F.sum(rows).alias("n_rows")))
    repeated = validated.agg(F.lit("repeated").alias("reason"), F.sum(rows - 1).alias("n_rows"))
    names = spark.createDataFrame([(r,) for r in (*VALIDATION_REASONS, "valid", "repeated")], "reason string")
    return (names.join(exploded.unionByName(repeated), "reason", "left")
            .select("reason", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows")))


def unknown_airport_codes(raw: DataFrame, airports: DataFrame) -> DataFrame:
    """(code, n_origin, n_dest): tidied codes used by flights but absent from the
    airport table, with how many rows use each as origin and as destination."""
    ends = raw.select(F.inline(F.array(
        F.struct(tidy_code("Origin").alias("code"), F.lit(1).alias("o"), F.lit(0).alias("d")),
        F.struct(tidy_code("Dest").alias("code"), F.lit(0).alias("o"), F.lit(1).alias("d")),
    )))
    counts = ends.groupBy("code").agg(F.sum("o").cast("bigint").alias("n_origin"),
                                      F.sum("d").cast("bigint").alias("n_dest"))
    known = broadcast_if_bounded(airports.select(F.col("iata").alias("code")))
    return counts.join(known, "code", "left_anti")


def unknown_tail_numbers(raw: DataFrame, planes: DataFrame) -> DataFrame:
    """(TailNum, n_rows): tail numbers, compared exactly, that the aircraft
    registry does not list; placeholders and a NULL group included."""
    counts = raw.groupBy("TailNum").agg(F.count(F.lit(1)).alias("n_rows"))
    # NULL never equals a registry key, so the NULL group stays listed.
    known = broadcast_if_bounded(planes.select(F.col("tailnum").alias("TailNum")))
    return counts.join(known, "TailNum", "left_anti")
