"""Cleaning operators: column allow-lists, flag filters, numeric parsing, the
target requirement, and data-dependent pruning of empty and constant columns.

Each operator is a plain DataFrame → DataFrame function. Pruning needs one
small aggregate that comes back to the driver (one number per column), and
then changes the projection; all other steps are lazy narrow projections and
filters that Catalyst fuses into the scan's codegen stage.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.functions import day_of_year, parse_decimal

# The 29 columns of the yearly on-time files, in file order and file spelling.
FLIGHT_COLUMNS = (
    "Year", "Month", "DayofMonth", "DayOfWeek", "DepTime", "CRSDepTime", "ArrTime",
    "CRSArrTime", "UniqueCarrier", "FlightNum", "TailNum", "ActualElapsedTime",
    "CRSElapsedTime", "AirTime", "ArrDelay", "DepDelay", "Origin", "Dest", "Distance",
    "TaxiIn", "TaxiOut", "Cancelled", "CancellationCode", "Diverted", "CarrierDelay",
    "WeatherDelay", "NASDelay", "SecurityDelay", "LateAircraftDelay",
)

# Columns of the raw files that are whole numbers; the others are text
# because the files write 'NA' into them.
FLIGHT_INT_COLUMNS = (
    "Year", "Month", "DayofMonth", "DayOfWeek", "CRSDepTime", "CRSArrTime",
    "FlightNum", "Distance", "Cancelled", "Diverted",
)

# The columns kept for the delay model, in file order. Everything known only
# after take-off (ArrTime, ActualElapsedTime, AirTime, TaxiIn, Diverted and the
# five cause delays) would leak the target, so it is not on this list;
# FlightNum, TailNum and CancellationCode are left out as well.
MODEL_INPUT_COLUMNS = (
    "Year", "Month", "DayofMonth", "DayOfWeek", "DepTime", "CRSDepTime", "CRSArrTime",
    "UniqueCarrier", "CRSElapsedTime", "ArrDelay", "DepDelay", "Origin", "Dest",
    "Distance", "TaxiOut", "Cancelled",
)

# Columns parsed to double by the cleaning step.
NUMERIC_COLUMNS = ("DepTime", "ArrDelay", "DepDelay", "TaxiOut", "CRSElapsedTime", "CRSArrTime", "Distance")

TARGET = "ArrDelay"

FLIGHT_SCHEMA = T.StructType([
    T.StructField(name, T.IntegerType() if name in FLIGHT_INT_COLUMNS else T.StringType())
    for name in FLIGHT_COLUMNS
])


def resolve_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Map wanted names onto the frame's own spelling, ignoring case.

    Files spell the day column ``DayofMonth`` or ``DayOfMonth``; callers can ask
    for either. A name that is not present at all is an error.
    """
    by_lower = {c.lower(): c for c in df.columns}
    out = []
    for name in names:
        actual = by_lower.get(name.lower())
        if actual is None:
            raise ValueError(f"column {name!r} not found among {df.columns}")
        out.append(actual)
    return out


def present(df: DataFrame, names: Iterable[str]) -> list[str]:
    """The subset of ``names`` that the frame still has (after pruning)."""
    have = set(df.columns)
    return [n for n in names if n in have]


def select_columns(df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Keep an allow-list of columns, in the list's order."""
    return df.select(*resolve_columns(df, keep))


def filter_flag(df: DataFrame, column: str, keep: int = 0) -> DataFrame:
    """Keep rows whose flag equals ``keep`` (a NULL flag loses the row), then drop
    the flag."""
    return df.where(F.col(column) == F.lit(keep)).drop(column)


def cast_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast columns to double in place. Text that is not a decimal number
    ('NA', '', '?') becomes NULL rather than failing the job."""
    types = dict(df.dtypes)
    exprs = {}
    for c in columns:
        if types[c] == "string":
            exprs[c] = parse_decimal(c)
        else:
            exprs[c] = F.col(c).cast("double")
    return df.withColumns(exprs)


def require_target(df: DataFrame, target: str = TARGET) -> DataFrame:
    """Drop rows without a target value; parsing ran first, so 'NA' goes too."""
    return df.where(F.col(target).isNotNull())


def add_day_of_year(df: DataFrame, out: str = "DayOfYear") -> DataFrame:
    """Append the ordinal day of Year-Month-DayofMonth (NULL for impossible dates)."""
    y, m, d = resolve_columns(df, ("Year", "Month", "DayOfMonth"))
    return df.withColumn(out, day_of_year(y, m, d))


def clean_flights(raw: DataFrame, key: str | None = None) -> DataFrame:
    """Raw on-time records → the cleaned model table.

    Keeps the sixteen model inputs, drops cancelled flights, parses the numeric
    text columns, requires an arrival delay and appends DayOfYear. Repeated
    input rows stay repeated. A ``key`` column, if given, is carried along
    unchanged (it is never profiled, pruned or used as a feature).
    """
    df = select_columns(raw, (*MODEL_INPUT_COLUMNS, *([key] if key else [])))
    df = filter_flag(df, "Cancelled", 0)
    df = cast_numeric(df, NUMERIC_COLUMNS)
    df = require_target(df, TARGET)
    return add_day_of_year(df)


def null_and_distinct_stats(df: DataFrame, columns: Sequence[str] | None = None) -> dict:
    """One pass: row count plus, per column, non-null count, min and max.

    ``min == max`` with at least one value means exactly one distinct non-null
    value, which avoids a count-distinct per column (an Expand that multiplies
    the rows by the column count).
    """
    columns = list(columns or df.columns)
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(columns):
        aggs += [
            F.count(F.col(c)).alias(f"n{i}"),
            (F.min(F.col(c)) == F.max(F.col(c))).alias(f"k{i}"),
        ]
    row = df.agg(*aggs).first()
    stats = {"rows": row["__rows"], "columns": {}}
    for i, c in enumerate(columns):
        stats["columns"][c] = {"non_null": row[f"n{i}"], "single_value": bool(row[f"k{i}"])}
    return stats


def prunable_columns(df: DataFrame, protect: Iterable[str] = (TARGET,)) -> tuple[list[str], list[str]]:
    """Columns to prune: (all-null columns, constant columns).

    All-null columns are only pruned when the frame has rows; a constant column
    holds exactly one distinct non-null value, so ``{7, NULL}`` is constant.
    Protected columns (the target) are never pruned.
    """
    protect = set(protect)
    stats = null_and_distinct_stats(df)
    all_null, constant = [], []
    if stats["rows"] == 0:
        return all_null, constant
    for c in df.columns:
        if c in protect:
            continue
        s = stats["columns"][c]
        if s["non_null"] == 0:
            all_null.append(c)
        elif s["single_value"]:
            constant.append(c)
    return all_null, constant


def drop_all_null_columns(df: DataFrame, protect: Iterable[str] = (TARGET,)) -> DataFrame:
    """Drop columns that hold no value at all (never on an empty frame)."""
    all_null, _ = prunable_columns(df, protect)
    return df.drop(*all_null)


def drop_constant_columns(df: DataFrame, protect: Iterable[str] = (TARGET,)) -> DataFrame:
    """Drop columns with exactly one distinct non-null value."""
    _, constant = prunable_columns(df, protect)
    return df.drop(*constant)


def prune_columns(df: DataFrame, protect: Iterable[str] = (TARGET,)) -> DataFrame:
    """Drop all-null columns, then constant ones, from a single statistics pass.

    A column that is not all-null keeps its distinct count when the all-null
    ones are removed, so both decisions come from the same aggregate.
    """
    all_null, constant = prunable_columns(df, protect)
    return df.drop(*all_null, *constant)


def drop_incomplete_rows(df: DataFrame) -> DataFrame:
    """Drop rows with NULL, or NaN in a floating column, anywhere."""
    return df.na.drop(how="any")


def complete_rows(clean: DataFrame, key: str | None = None) -> DataFrame:
    """Pruned columns and complete rows only: what the model trains on. A
    ``key`` column is carried along and never pruned."""
    if key:
        pruned = prune_columns(clean.drop(key))
        kept = clean.select(*pruned.columns, key)
        return drop_incomplete_rows(kept)
    return drop_incomplete_rows(prune_columns(clean))
