"""Model invariants on the smallest tables: the split, the layout, the
selection and the forest."""

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F
from pyspark.sql import functions as F

from contrail.operators import model as M
from contrail.operators.features import fit_layout
from contrail.plans import cleaned, model

FORBIDDEN = {"ArrTime", "ActualElapsedTime", "AirTime", "TaxiIn", "Diverted", "CarrierDelay", "WeatherDelay",
             "NASDelay", "SecurityDelay", "LateAircraftDelay", "ArrDelay", "Cancelled"}


def test_split_is_disjoint_and_complete(spark, sf0001):
    c = cleaned.complete_flight_rows(spark, sf0001).withColumn("__id", F.monotonically_increasing_id())
    c = c.persist()
    train, test = M.split(c)
    a = {r[0] for r in train.select("__id").collect()}
    b = {r[0] for r in test.select("__id").collect()}
    assert not (a & b) and len(a) + len(b) == c.count()
    c.unpersist()


def test_layout_has_no_target_or_leaking_column(spark, sf0001):
    layout = fit_layout(cleaned.complete_flight_rows(spark, sf0001))
    assert not {s.source_column for s in layout.slots} & FORBIDDEN
    assert [s.source_column for s in layout.slots[:7]] == [
        "DepTime", "CRSDepTime", "CRSArrTime", "CRSElapsedTime", "DepDelay", "TaxiOut", "DisType"]
    assert [s.slot for s in layout.slots] == list(range(len(layout.slots)))


def test_forest_importances(spark, sf0001):
    rows = model.random_forest_fit(spark, sf0001).collect()
    assert len(rows) == 10
    assert sum(r.importance for r in rows) == pytest.approx(1.0)
    by_slot = {r.slot: r.importance for r in rows}
    assert 4 in by_slot and by_slot[4] == max(by_slot.values())


def test_selector_in_pipeline_beats_mean(spark, sf0001):
    data = M.labelled(cleaned.complete_flight_rows(spark, sf0001))
    train, test = M.split(data)
    prepared = M.preparation().fit(train)
    fitted = PipelineModel([*prepared.stages, M.forest(10, 6).fit(prepared.transform(train))])
    metrics = M.regression_metrics(fitted.transform(test)).first()
    assert 0 < metrics.r2 <= 1
    labels = [r.label for r in train.select("label").collect()]
    preds = [r.prediction for r in fitted.transform(test).select("prediction").collect()]
    assert min(labels) <= min(preds) and max(preds) <= max(labels)


def test_grid_search_picks_the_lowest_error_and_refits(spark, sf0001):
    data = M.with_folds(M.labelled(cleaned.complete_flight_rows(spark, sf0001).withColumn("row_key", F.col("Distance").cast("string"))))
    result, best = M.cross_validate(data, M.preparation(), num_trees=(2, 3), max_depth=(1, 4), folds=2)
    assert [s[:2] for s in result.settings] == [(2, 1), (2, 4), (3, 1), (3, 4)]
    assert result.best == min(result.settings, key=lambda s: s[2])[:2]
    assert best.stages[-1].getNumTrees == result.best[0]
