"""Jobs over the cleaned model table (W) and its complete rows (C): the
cleaning itself, the column profile, and the checks that decide pruning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.functions import hhmm_hour, tidy_code
from contrail.operators import cleaning, profiling
from contrail.operators.cleaning import TARGET
from contrail.operators.delays import approx_quantiles
from contrail.operators.drift import column_drift
from contrail.operators.history import prior_delay_features
from contrail.session import read_table

# Candidate predictors whose correlation with arrival delay is reported.
CORRELATION_CANDIDATES = (
    "DayOfWeek", "DepTime", "CRSDepTime", "CRSArrTime", "CRSElapsedTime", "DepDelay", "Distance", "TaxiOut",
)

# Cleaned columns whose values have an order that matters; the others are codes.
MEASURES = ("DepTime", "CRSDepTime", "CRSArrTime", "CRSElapsedTime", "ArrDelay", "DepDelay", "Distance", "TaxiOut")

# The clock-time columns that the model reduces to hours.
HHMM_COLUMNS = ("DepTime", "CRSDepTime", "CRSArrTime")


def clean_flight_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw records → W: sixteen model columns, flown flights, parsed numbers,
    a present arrival delay, and DayOfYear."""
    return cleaning.clean_flights(read_table(spark, tables_dir, "flight_rows"))


def complete_flight_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """W with all-null and constant columns pruned and incomplete rows dropped."""
    return cleaning.complete_rows(clean_flight_rows(spark, tables_dir))


def _pruned(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, list[str], list[str]]:
    w = clean_flight_rows(spark, tables_dir)
    all_null, constant = cleaning.prunable_columns(w)
    return w, all_null, constant


def stage_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows after each cleaning stage: read, not_cancelled, with_target, complete."""
    raw = read_table(spark, tables_dir, "flight_rows", ["Cancelled"])
    read = raw.agg(F.count(F.lit(1)).alias("read"),
                   F.count_if(F.col("Cancelled") == 0).cast("bigint").alias("not_cancelled"))
    w, all_null, constant = _pruned(spark, tables_dir)
    kept = w.drop(*all_null, *constant)
    complete_flag = F.lit(True)
    for c, t in kept.dtypes:
        ok = F.col(c).isNotNull()
        if t in ("double", "float"):
            ok = ok & ~F.isnan(F.col(c))
        complete_flag = complete_flag & ok
    later = kept.agg(F.count(F.lit(1)).alias("with_target"),
                     F.count_if(complete_flag).cast("bigint").alias("complete"))
    both = read.crossJoin(later)
    return both.select(F.inline(F.array(*[
        F.struct(F.lit(s).alias("stage"), F.col(s).alias("n_rows"))
        for s in ("read", "not_cancelled", "with_target", "complete")
    ])))


def all_null_column_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.null_report(clean_flight_rows(spark, tables_dir))


def constant_column_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    w, all_null, _ = _pruned(spark, tables_dir)
    cols = [c for c in w.columns if c not in all_null]
    counts = profiling.distinct_counts(w, cols)
    return counts.select("column_name", "n_distinct", (F.col("n_distinct") == 1).alias("dropped"))


def describe_numeric_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    w, all_null, _ = _pruned(spark, tables_dir)
    kept = w.drop(*all_null)
    return profiling.describe(kept, profiling.numeric_columns(kept))


def null_counts_per_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    w, all_null, constant = _pruned(spark, tables_dir)
    return profiling.null_counts(w.drop(*all_null, *constant))


def value_counts_per_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    w, all_null, constant = _pruned(spark, tables_dir)
    return profiling.value_counts(w.drop(*all_null, *constant))


def _correlations(spark: SparkSession, tables_dir: str, nulls: str) -> DataFrame:
    w, all_null, constant = _pruned(spark, tables_dir)
    kept = w.drop(*all_null, *constant)
    return profiling.target_correlation(kept, TARGET, cleaning.present(kept, CORRELATION_CANDIDATES), nulls)


def arrival_delay_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _correlations(spark, tables_dir, "skip")


def arrival_delay_correlations_null_as_zero(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _correlations(spark, tables_dir, "zero")


def distance_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = complete_flight_rows(spark, tables_dir)
    return profiling.column_range(c, "Distance").toDF("min_distance", "max_distance")


def hhmm_hour_mapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct hhmm value of the three clock columns with its hour."""
    w = clean_flight_rows(spark, tables_dir)
    cols = cleaning.present(w, HHMM_COLUMNS)
    pairs = w.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("hhmm")) for c in cols
    ])))
    return (pairs.where(F.col("hhmm").isNotNull())
            .groupBy("column_name", "hhmm").agg(F.count(F.lit(1)).alias("n_rows"))
            .select("column_name", "hhmm", hhmm_hour("hhmm").alias("hour"), "n_rows"))


def origin_counts_by_code_desc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts per Origin exactly as written, ordered by the code descending,
    NULL last. The grouped table has one row per code, so numbering it in a
    single ordered window is cheap."""
    w = clean_flight_rows(spark, tables_dir)
    counts = w.groupBy("Origin").agg(F.count("Origin").alias("cnt"))
    order = Window.orderBy(F.col("Origin").desc_nulls_last())
    return counts.select(F.row_number().over(order).alias("position"), "Origin", "cnt")


def first_rows_preview(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` cleaned rows in ascending order of all columns, NULL
    first. The sort is a top-n (TakeOrderedAndProject): each partition keeps
    only its own n best rows."""
    w = clean_flight_rows(spark, tables_dir)
    order = [F.col(c).asc_nulls_first() for c in w.columns]
    top = w.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("position"), *w.columns)


def approx_arrival_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = clean_flight_rows(spark, tables_dir).select(tidy_code("Origin").alias("origin"), TARGET)
    return approx_quantiles(w, "origin", TARGET, (0.5, 0.9, 0.99))


def flight_profile_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned table's profile as (column_name, metric, value) rows.

    Every column gets n_null and n_distinct; the columns that pruning drops
    (entirely NULL, or a single distinct value) get nothing else, which is how
    the report shows them. The others get n, mean, stddev, min and max when
    numeric, and the candidates their correlation with arrival delay. Rows
    with column_name '*' count the rows at each stage.

    Apart from the pruning decision, the whole report takes three passes: one
    aggregate over the cleaned rows for every count, summary, correlation and
    stage count, one grouped pass for the distinct counts, and a one-column
    count over the raw records.
    """
    w, all_null, constant = _pruned(spark, tables_dir)
    kept = [c for c in w.columns if c not in all_null and c not in constant]
    types = dict(w.dtypes)
    rows = F.count(F.lit(1))

    def entry(column: str, metric: str, value) -> Column:
        return F.struct(F.lit(column).alias("column_name"), F.lit(metric).alias("metric"),
                        value.cast("double").alias("value"))

    complete = F.lit(True)
    for c in kept:
        ok = F.col(c).isNotNull()
        if types[c] in ("double", "float"):
            ok = ok & ~F.isnan(F.col(c))
        complete = complete & ok
    entries = [entry(c, "n_null", F.count_if(F.col(c).isNull())) for c in w.columns]
    for c in kept:
        if types[c] in profiling.NUMERIC_TYPES:
            x = F.col(c).cast("double")
            n = F.count(x)
            entries += [entry(c, "n", n), entry(c, "mean", F.avg(x)),
                        entry(c, "stddev", F.when(n >= 2, F.stddev_samp(x))),
                        entry(c, "min", F.min(x)), entry(c, "max", F.max(x))]
    y = F.col(TARGET).cast("double")
    for c in cleaning.present(w.select(*kept), CORRELATION_CANDIDATES):
        x = F.col(c).cast("double")
        denom = F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x))
        entries.append(entry(c, "corr_arrdelay", F.when(denom > 0, F.regr_sxy(y, x) / denom)))
    entries += [entry("*", "rows_with_target", rows), entry("*", "rows_complete", F.count_if(complete))]
    fused = w.agg(F.array(*entries).alias("e")).select(F.inline("e"))

    distinct = profiling.distinct_counts(w).select(
        "column_name", F.lit("n_distinct").alias("metric"), F.col("n_distinct").cast("double").alias("value"))
    raw = read_table(spark, tables_dir, "flight_rows", ["Cancelled"])
    stages = raw.agg(F.array(
        entry("*", "rows_read", rows),
        entry("*", "rows_not_cancelled", F.count_if(F.col("Cancelled") == 0)),
    ).alias("e")).select(F.inline("e"))
    return fused.unionByName(distinct).unionByName(stages)


def flight_sql_view(spark: SparkSession, tables_dir: str, query: str | None = None,
                    name: str = "flights") -> DataFrame:
    """Register the cleaned flights as the temp view ``name`` and run caller
    SQL over it. Without a query, a per-carrier delay summary is returned."""
    clean_flight_rows(spark, tables_dir).createOrReplaceTempView(name)
    query = query or (
        f"SELECT UniqueCarrier, count(*) AS flights, avg(ArrDelay) AS mean_arr_delay, "
        f"avg(DepDelay) AS mean_dep_delay FROM {name} GROUP BY UniqueCarrier"
    )
    return spark.sql(query)


def delay_history_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned flights with the recent mean delays of their origin, carrier and
    route: further inputs of the delay model that are known the day before."""
    return prior_delay_features(clean_flight_rows(spark, tables_dir))


def describe_text_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, first and last value of each text column of the cleaned flights,
    all-null columns left out; values compare byte by byte."""
    w, all_null, _ = _pruned(spark, tables_dir)
    columns = [c for c, t in w.dtypes if t == "string" and c not in all_null]
    found = w.agg(*[F.struct(F.lit(c).alias("column_name"), F.count(c).alias("n"), F.min(c).alias("min_value"),
                             F.max(c).alias("max_value")).alias(c) for c in columns])
    return found.select(F.inline(F.array(*columns)))


def model_input_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Does a model trained on the past still fit its inputs? Compares each
    column of the latest year's cleaned flights with all earlier ones."""
    return column_drift(clean_flight_rows(spark, tables_dir), "Year", MEASURES)
