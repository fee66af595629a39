"""The arrival-delay model: encoding, chi-square selection, the random forest,
its cross-validated tuning, scoring and metrics.

Two orders are offered. ``flight_delay_model`` splits first and refits every
data-dependent step (bins, levels, selection, categorical indexing, forest)
inside each cross-validation fold. ``flight_delay_model_reference_order``
fits bins, levels, selection and indexing once on all complete rows before
the split, then tunes only the forest; the report queries (slot scores, the
single forest, the grid, the best model, the hold-out predictions) describe
that order.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators import model as M
from contrail.operators.features import (
    FeatureLayout,
    edges_table,
    encode_scalars,
    fit_distance_bins,
    fit_layout,
    sparse_features,
)
from contrail.operators.features import category_index as index_levels
from contrail.operators.features import one_hot_levels as one_hot
from contrail.operators.forecast import departure_facts_of_records, departure_preparation
from contrail.operators.risk import late_share_by_tenth
from contrail.operators.selection import chi_square_scores as score_slots
from contrail.operators.selection import selected_slots, slot_categories, top_slots
from contrail.operators.cleaning import clean_flights, complete_rows
from contrail.plans.cleaned import clean_flight_rows, flight_profile_report
from contrail.session import fingerprint, fresh_dir, read_table, shared_table
from contrail.sources.csv_files import stage_flight_files


def row_key(source: DataFrame, table: str) -> Column:
    """A key that no two rows of a stored table share and that stays when the
    table is copied elsewhere: the CSV file and line a row came from where the
    table says so, else its Parquet file's path below ``table`` and its place there."""
    if {"file_name", "line_no"} <= set(source.columns):
        return F.concat_ws(":", "file_name", F.col("line_no").cast("string"))
    below = F.element_at(F.split(F.col("_metadata.file_path"), f"/{re.escape(table)}/?"), -1)
    return F.concat_ws(":", below, F.col("_metadata.row_index").cast("string"))


def _complete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete rows with a stable ``row_key`` (see :func:`row_key`), written once per session as a work table that every later pass
    and every model job reads.

    The key makes the train/test split and the folds independent of how the
    data happens to be partitioned; it is never a feature.
    """
    source = read_table(spark, tables_dir, "flight_rows")

    def build() -> DataFrame:
        raw = source.withColumn(M.ROW_KEY, row_key(source, "flight_rows.parquet"))
        return complete_rows(clean_flights(raw, key=M.ROW_KEY), key=M.ROW_KEY)

    return shared_table(spark, "complete-flight-rows", source, build)


def distance_bin_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return edges_table(spark, fit_distance_bins(_complete(spark, tables_dir)))


def distance_bin_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = _complete(spark, tables_dir)
    layout = fit_layout(c)
    counts = (encode_scalars(c.select("Distance"), layout.edges)
              .groupBy(F.col("DisType").cast("int").alias("bucket")).agg(F.count(F.lit(1)).alias("n_rows")))
    buckets = spark.range(len(layout.edges) - 1).select(F.col("id").cast("int").alias("bucket"))
    return (buckets.join(counts, "bucket", "left")
            .select("bucket", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows")))


def category_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return index_levels(_complete(spark, tables_dir))


def one_hot_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return one_hot(index_levels(_complete(spark, tables_dir)))


def feature_vector_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fit_layout(_complete(spark, tables_dir)).table(spark)


def encoded_training_set(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write the label and the feature vector of every complete flight to
    ``out``, by default a fresh work folder, for learners outside this library."""
    c = _complete(spark, tables_dir)
    out = out or fresh_dir(spark, "encoded-training-set")
    sparse_features(c, fit_layout(c), "ArrDelay").write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


@dataclass
class Selection:
    complete: DataFrame
    layout: FeatureLayout
    encoded: DataFrame
    scores: DataFrame
    slots: list[int]


def _selection(spark: SparkSession, tables_dir: str) -> Selection:
    c = _complete(spark, tables_dir)
    layout = fit_layout(c)
    encoded = encode_scalars(c, layout.edges)
    scores = score_slots(encoded, layout, "ArrDelay")
    return Selection(c, layout, encoded, scores, selected_slots(scores, M.TOP_K))


def chi_square_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = _complete(spark, tables_dir)
    layout = fit_layout(c)
    return score_slots(encode_scalars(c, layout.edges), layout, "ArrDelay")


def chi_square_top_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_slots(chi_square_scores(spark, tables_dir), M.TOP_K)


def selected_slot_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _selection(spark, tables_dir)
    return slot_categories(s.encoded, s.layout, s.slots, M.MAX_CATEGORIES)


def train_test_split_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    train, test = M.split(_complete(spark, tables_dir))
    return (train.agg(F.lit("train").alias("split"), F.count(F.lit(1)).alias("n_rows"))
            .unionByName(test.agg(F.lit("test").alias("split"), F.count(F.lit(1)).alias("n_rows"))))


@dataclass
class Prepared:
    selection: Selection
    train: DataFrame
    test: DataFrame


def _prepared(spark: SparkSession, tables_dir: str) -> Prepared:
    """Reference order: selection and categorical indexing fitted on all
    complete rows, then the 70/30 split. The training rows are persisted for
    the many forest fits that follow."""
    s = _selection(spark, tables_dir)
    data = M.labelled(s.complete)
    selected = M.SlotSelectorModel(s.layout, s.slots).transform(data)
    indexed = (M.vector_indexer().fit(selected).transform(selected)
               .select("indexedFeatures", "label", M.ROW_KEY))
    train, test = M.split(indexed)
    train = M.spread(M.with_folds(train)).persist(StorageLevel.MEMORY_AND_DISK)
    return Prepared(s, train, test)


def random_forest_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = _prepared(spark, tables_dir)
    model = M.forest(10, 10).fit(p.train)
    imp = model.featureImportances.toArray().tolist()
    rows = [(i, p.selection.slots[i], float(v)) for i, v in enumerate(imp)]
    return spark.createDataFrame(rows, "position int, slot int, importance double")


# Cross-validated grids already fitted in this session, by state of the table: the
# grid, best-model, hold-out and metrics reports all describe the same 21
# forest fits, so they share one.
_FITTED_GRIDS: dict[tuple, tuple] = {}


def _grid(spark: SparkSession, tables_dir: str):
    key = (spark.sparkContext.applicationId, *fingerprint(read_table(spark, tables_dir, "flight_rows")))
    if key not in _FITTED_GRIDS:
        p = _prepared(spark, tables_dir)
        found, best = M.cross_validate(p.train)
        p.train.unpersist()
        _FITTED_GRIDS[key] = p, best, found
    return _FITTED_GRIDS[key]


def forest_grid_cross_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, _, g = _grid(spark, tables_dir)
    rows = [(t, d, m, (t, d) == g.best) for t, d, m in g.settings]
    return spark.createDataFrame(rows, "num_trees int, max_depth int, mean_rmse double, is_best boolean")


def best_model_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    p, best, g = _grid(spark, tables_dir)
    imp = best.stages[-1].featureImportances.toArray().tolist()
    slots = p.selection.layout.slots
    rows = []
    for i, v in enumerate(imp):
        s = slots[p.selection.slots[i]]
        rows.append((g.best[0], g.best[1], i, s.slot, s.source_column, s.level, float(v)))
    return spark.createDataFrame(rows, "num_trees int, max_depth int, position int, slot int, "
                                       "source_column string, level string, importance double")


def holdout_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    p, best, _ = _grid(spark, tables_dir)
    return best.transform(p.test).select("label", "prediction")


def depdelay_baseline_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = _complete(spark, tables_dir)
    return M.regression_metrics(c, "ArrDelay", "DepDelay")


def _metrics_row(spark, best, scored: DataFrame) -> DataFrame:
    m = M.regression_metrics(scored)
    return m.select(F.lit(best[0]).alias("best_num_trees"), F.lit(best[1]).alias("best_max_depth"),
                    F.col("n").alias("test_rows"), F.col("rmse").alias("test_rmse"), F.col("r2").alias("test_r2"))


def flight_delay_model_reference_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    p, best, g = _grid(spark, tables_dir)
    scored = best.transform(p.test)
    return _metrics_row(spark, g.best, scored)


@dataclass
class ModelRun:
    """Everything the whole job produces, as tables."""

    profile: DataFrame
    model_report: DataFrame
    predictions: DataFrame
    metrics: DataFrame


def run_flight_delay_model(spark: SparkSession, tables_dir: str, out: str | None = None, **grid) -> ModelRun:
    """The whole job: clean, profile, split, then cross-validate the full
    pipeline (selection, indexing, forest refitted per fold), refit the best
    setting on all training rows and score the held-out rows. Each result is
    written to its own table under ``out``, by default a fresh work folder.
    ``grid`` goes to the grid search."""
    out = out or fresh_dir(spark, "flight-delay-model")

    def stored(name: str, table: DataFrame) -> DataFrame:
        table.write.mode("overwrite").parquet(f"{out}/{name}")
        return spark.read.parquet(f"{out}/{name}")

    profile = stored("profile", flight_profile_report(spark, tables_dir))
    data = M.labelled(_complete(spark, tables_dir))
    train, test = M.split(data)
    train = M.spread(M.with_folds(train)).persist(StorageLevel.MEMORY_AND_DISK)
    g, best = M.cross_validate(train, M.preparation(), **grid)
    train.unpersist()
    selector, forest = best.stages[0], best.stages[-1]
    imp = forest.featureImportances.toArray().tolist()
    rows = []
    for i, v in enumerate(imp):
        s = selector.layout.slots[selector.slots[i]]
        rows.append((g.best[0], g.best[1], i, s.slot, s.source_column, s.level, float(v)))
    report = spark.createDataFrame(rows, "num_trees int, max_depth int, position int, slot int, "
                                         "source_column string, level string, importance double")
    predictions = stored("predictions", best.transform(test).select("label", "prediction"))
    return ModelRun(profile, stored("model_report", report), predictions,
                    stored("metrics", _metrics_row(spark, g.best, predictions)))


def flight_delay_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_flight_delay_model(spark, tables_dir).metrics


def csv_to_delay_model(spark: SparkSession, csv_dir: str, out: str | None = None, **grid) -> DataFrame:
    """From a folder of on-time CSV files to a model of arrival delay.

    Lands the files as ``flight_rows.parquet`` under ``out``, by default a fresh
    work folder, with malformed lines set aside, then writes the tables of
    :func:`run_flight_delay_model` beside it. Returns its metrics and the number
    of rows staged and of those complete enough to train on. ``grid`` goes to
    the grid search."""
    out = out or fresh_dir(spark, "csv-to-delay-model")
    staged = stage_flight_files(spark, csv_dir, f"{out}/flight_rows.parquet")
    metrics = run_flight_delay_model(spark, out, out, **grid).metrics
    return metrics.select(F.lit(staged.count()).cast("long").alias("staged_rows"),
                          F.lit(_complete(spark, out).count()).cast("long").alias("complete_rows"), "*")


def next_year_delay_forecast(spark: SparkSession, tables_dir: str, out: str | None = None, **grid) -> DataFrame:
    """Does the model still hold a year on? Fit and tune it on all years before
    the latest, score every flight of that year, and report the errors by month.

    Levels unseen in training score like the level without a slot. The scored
    flights are written to ``out``, by default a fresh work folder. Records of a
    single year give no rows. ``grid`` goes to the grid search."""
    c = _complete(spark, tables_dir)
    if "Year" not in c.columns:  # a single year is a constant column, which was pruned
        return spark.createDataFrame([], "Month int, n_rows long, mean_arr_delay double, depdelay_rmse double, model_rmse double, model_bias double")
    if "Month" not in c.columns:
        c = c.withColumn("Month", F.lit(read_table(spark, tables_dir, "flight_rows", ["Month"]).first()[0]))
    latest = c.agg(F.max("Year")).first()[0]
    data = M.labelled(c)
    train = M.spread(M.with_folds(data.where(F.col("Year") < latest))).persist(StorageLevel.MEMORY_AND_DISK)
    _, best = M.cross_validate(train, M.preparation(), **grid)
    train.unpersist()
    out = out or fresh_dir(spark, "next-year-forecasts")
    (best.transform(data.where(F.col("Year") == latest)).select("Month", "DepDelay", "label", "prediction")
     .write.mode("overwrite").parquet(out))
    error, naive = F.col("prediction") - F.col("label"), F.col("DepDelay") - F.col("label")
    return (spark.read.parquet(out).groupBy("Month")
            .agg(F.count("*").alias("n_rows"), F.avg("label").alias("mean_arr_delay"), F.sqrt(F.avg(naive * naive)).alias("depdelay_rmse"),
                 F.sqrt(F.avg(error * error)).alias("model_rmse"), F.avg(error).alias("model_bias")))


def save_departure_model(spark: SparkSession, tables_dir: str, path: str, **grid) -> str:
    """Tune and fit a forest of arrival delay on what is known when a flight
    leaves, over all complete flight records, and save it under ``path``, which
    must not exist yet. ``grid`` goes to the grid search."""
    facts = departure_facts_of_records(_complete(spark, tables_dir), M.ROW_KEY)
    train = M.spread(M.with_folds(facts)).persist(StorageLevel.MEMORY_AND_DISK)
    _, best = M.cross_validate(train, departure_preparation(), **grid)
    train.unpersist()
    best.write().save(path)
    return path


def late_arrival_risk(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Which flights are likely to be late, going by the schedule? Learns from
    all years before the latest and checks the forecasts on that year.

    The risk of every flight of the year is written to ``out``, by default a
    fresh work folder. Records of a single year give no rows."""
    flights = clean_flight_rows(spark, tables_dir)
    first, latest = flights.agg(F.min("Year"), F.max("Year")).first()
    if first == latest:
        return spark.createDataFrame([], "tenth int, n_rows long, mean_risk double, late_share double")
    return late_share_by_tenth(flights, latest, out or fresh_dir(spark, "late-arrival-risk"))
