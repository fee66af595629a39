"""Model stages: slot selection as a pipeline estimator, the random-forest
regressor, cross-validation over the tree grid, and regression metrics.

``SlotSelector`` fits, on whatever rows it is given, the distance bins, the
category levels, the chi-square scores and the top-k slots, and its model
emits just those k slots as a dense vector. Cross-validation refits everything
label-aware on each training fold, so held-out rows never inform the features they are scored with.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Pipeline, PipelineModel
from pyspark.ml.feature import VectorIndexer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.operators.cleaning import TARGET
from contrail.operators.features import FeatureLayout, encode_scalars, slot_values
from contrail.operators.forest import ForestRegressor
from contrail.operators.selection import fit_parts

SEED = 42
NUM_TREES_GRID = (10, 50)
MAX_DEPTH_GRID = (10, 15)
FOLDS = 5
TOP_K = 10
MAX_CATEGORIES = 20


class SlotSelectorModel(Model):
    """Adds ``outputCol``: the selected slots of each row as a dense vector."""

    def __init__(self, layout: FeatureLayout, slots: Sequence[int], output_col: str = "selectedFeatures"):
        super().__init__()
        self.layout = layout
        self.slots = list(slots)
        self.output_col = output_col

    def _transform(self, dataset: DataFrame) -> DataFrame:
        encoded = encode_scalars(dataset, self.layout.edges)
        return encoded.withColumn(self.output_col, slot_values(encoded, self.layout, self.slots))


class SlotSelector(Estimator):
    """Fits the feature layout and keeps the ``k`` slots with the highest
    chi-square statistic against the label column."""

    k = Param(Params._dummy(), "k", "number of slots to keep", typeConverter=TypeConverters.toInt)
    labelCol = Param(Params._dummy(), "labelCol", "label column", typeConverter=TypeConverters.toString)
    outputCol = Param(Params._dummy(), "outputCol", "output vector column", typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, k: int = TOP_K, labelCol: str = "label", outputCol: str = "selectedFeatures"):
        super().__init__()
        self._setDefault(k=TOP_K, labelCol="label", outputCol="selectedFeatures")
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> SlotSelectorModel:
        return self.fit_parts(dataset, [F.lit(True)])[0]

    def fit_parts(self, dataset: DataFrame, parts: Sequence[Column]) -> list[SlotSelectorModel]:
        """A model for each of ``parts``, conditions on the rows, fitted on its
        rows alone. All parts share one pass over the rows."""
        return [SlotSelectorModel(layout, slots, self.getOrDefault(self.outputCol))
                for layout, slots in fit_parts(dataset, self.getOrDefault(self.labelCol), parts, self.getOrDefault(self.k))]


def labelled(complete: DataFrame) -> DataFrame:
    """Complete rows with ``label`` = arrival delay; ArrDelay itself is never a
    feature."""
    return complete.withColumn("label", F.col(TARGET).cast("double")).drop(TARGET)


ROW_KEY = "row_key"
FOLD = "fold"


def uniform(key: str, seed: int) -> Column:
    """A number in [0, 1) drawn from a seeded hash of a row key: the same row
    gets the same number however the data is partitioned or ordered."""
    return F.xxhash64(F.lit(seed), F.col(key)).bitwiseAND(F.lit((1 << 53) - 1)) / float(1 << 53)


def split(df: DataFrame, train_share: float = 0.7, seed: int = SEED,
          key: str | None = ROW_KEY) -> tuple[DataFrame, DataFrame]:
    """Seeded random split; every row lands in exactly one part.

    With a row key the draw is a hash of the key, so the split does not depend
    on partitioning (one row per key; repeated records have distinct keys).
    Without one, ``randomSplit`` is used, whose draw follows the partitioning.
    """
    if key and key in df.columns:
        u = uniform(key, seed)
        return df.where(u < train_share), df.where(u >= train_share)
    train, test = df.randomSplit([train_share, 1 - train_share], seed)
    return train, test


def with_folds(df: DataFrame, folds: int = FOLDS, seed: int = SEED, key: str = ROW_KEY) -> DataFrame:
    """Add ``fold`` (0..folds-1) from a hash of the row key salted differently
    from the split, for CrossValidator's ``foldCol``."""
    return df.withColumn(FOLD, F.floor(uniform(key, seed + 1) * folds).cast("int"))


def spread(df: DataFrame, rows_per_partition: int = 100_000, least: int = 8) -> DataFrame:
    """Training input dealt out by row key, in partitions of about
    rows_per_partition rows and at least ``least`` of them."""
    return df.repartition(max(least, -(-df.count() // rows_per_partition)), ROW_KEY)


def forest(num_trees: int = 10, max_depth: int = 10, features: str = "indexedFeatures") -> ForestRegressor:
    """Regression forest: variance impurity, bootstrap samples, 32 bins; seeded."""
    return ForestRegressor(labelCol="label", featuresCol=features, numTrees=num_trees, maxDepth=max_depth, keyCol=ROW_KEY, seed=SEED)


def vector_indexer(input_col: str = "selectedFeatures") -> VectorIndexer:
    """Slots with at most 20 distinct values become categorical; values unseen
    at fit time go to an extra category instead of failing."""
    return VectorIndexer(inputCol=input_col, outputCol="indexedFeatures", maxCategories=MAX_CATEGORIES,
                         handleInvalid="keep")


@dataclass
class GridResult:
    settings: list[tuple[int, int, float]]
    best: tuple[int, int]


def cross_validate(train: DataFrame, prepare: Pipeline | None = None, num_trees=NUM_TREES_GRID,
                   max_depth=MAX_DEPTH_GRID, folds: int = FOLDS) -> tuple[GridResult, PipelineModel]:
    """Grid search by mean held-out RMSE over the folds of ``fold``, and the
    best setting refitted on all rows.

    ``prepare`` (selection, indexing) doesn't depend on the grid, so it is
    fitted once per fold and its output serves the forests of all settings.
    """
    parts = [F.col(FOLD) != fold for fold in range(folds)]
    prepared = fitted_on_parts(prepare or Pipeline(stages=[]), train, [*parts, F.lit(True)])
    settings = [(t, d) for t in num_trees for d in max_depth]
    errors = {setting: [] for setting in settings}
    learner = forest()
    grid = [{learner.numTrees: t, learner.maxDepth: d} for t, d in settings]
    columns = ("indexedFeatures", "label", FOLD, ROW_KEY)
    for part in parts:
        rows = next(prepared).transform(train).select(*columns).persist()
        forests = [fitted for _, fitted in sorted(learner.fitMultiple(rows.where(part), grid), key=lambda found: found[0])]
        for setting, error in zip(settings, held_out_errors(forests, rows.where(~part)), strict=True):
            errors[setting].append(error)
        rows.unpersist()
    result = grid_result([(t, d, sum(errors[t, d]) / folds) for t, d in settings])
    final = next(prepared)
    rows = final.transform(train).select(*columns).persist()
    best = forest(*result.best).fit(rows)
    rows.unpersist()
    return result, PipelineModel([*final.stages, best])


def fitted_on_parts(prepare: Pipeline, rows: DataFrame, parts: Sequence[Column]) -> Iterator[PipelineModel]:
    """``prepare`` fitted on each of ``parts``, conditions on the rows. A slot
    selector at its start is fitted for all of them at once."""
    stages = prepare.getStages()
    if not (stages and isinstance(stages[0], SlotSelector)):
        yield from (prepare.fit(rows.where(part)) for part in parts)
        return
    for part, selector in zip(parts, stages[0].fit_parts(rows, parts), strict=True):
        rest = Pipeline(stages=stages[1:]).fit(selector.transform(rows.where(part)))
        yield PipelineModel([selector, *rest.stages])


def held_out_errors(models: Sequence[Model], held: DataFrame) -> list[float]:
    """Each model's RMSE on the same rows, in one pass."""
    for i, model in enumerate(models):
        held = model.transform(held).withColumnRenamed("prediction", f"prediction{i}")
    errors = [F.col(f"prediction{i}") - F.col("label") for i in range(len(models))]
    found = held.agg(*[F.sqrt(F.avg(error * error)) for error in errors]).first()
    return [math.nan if error is None else error for error in found]


def grid_result(settings: list[tuple[int, int, float]]) -> GridResult:
    """The settings with their mean held-out RMSE; the best is the lowest, ties
    going to fewer trees, then lower depth."""
    best = min(settings, key=lambda r: (r[2], r[0], r[1]))
    return GridResult(settings, (best[0], best[1]))


def preparation() -> Pipeline:
    """Selector → categorical-slot indexer, fitted anew in every fold."""
    return Pipeline(stages=[SlotSelector(k=TOP_K, labelCol="label"), vector_indexer()])


def regression_metrics(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: n, rmse = sqrt(mean squared error) and r2 = 1 − SSE / SST with
    the mean over the same rows; r2 is NULL for a constant label or no rows."""
    y, p = F.col(label).cast("double"), F.col(prediction).cast("double")
    agg = scored.agg(F.count(F.lit(1)).alias("n"),
                     F.sum((y - p) * (y - p)).alias("sse"),
                     F.var_pop(y).alias("var"))
    sst = F.col("var") * F.col("n")
    return agg.select("n",
                      F.sqrt(F.try_divide(F.col("sse"), F.col("n"))).alias("rmse"),
                      F.when(sst > 0, 1 - F.col("sse") / sst).alias("r2"))
