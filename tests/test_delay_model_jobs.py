"""The delay model's whole jobs, on a small grid: from CSV files to metrics,
and from past years to the following one."""

import math
from collections import defaultdict

import pytest

from contrail.plans import cleaned, model
from contrail.session import fresh_dir, read_table

GRID = {"num_trees": (5,), "max_depth": (4, 6), "folds": 2}


def test_from_csv_files_to_metrics(spark, sf0001):
    flights = read_table(spark, sf0001, "flight_rows")
    source, out = fresh_dir(spark, "csv"), fresh_dir(spark, "out")
    (flights.withColumnRenamed("DayofMonth", "DayOfMonth").repartition(3)
     .write.csv(f"{source}/ontime", header=True, nullValue="NA", compression="gzip"))
    found = model.csv_to_delay_model(spark, source, out, **GRID).first()
    assert found.staged_rows == flights.count()
    assert found.complete_rows == cleaned.complete_flight_rows(spark, sf0001).count()
    assert found.best_num_trees == 5 and found.best_max_depth in (4, 6)
    scored = spark.read.parquet(f"{out}/predictions").collect()
    mean = sum(r.label for r in scored) / len(scored)
    errors, spread = sum((r.label - r.prediction) ** 2 for r in scored), sum((r.label - mean) ** 2 for r in scored)
    assert found.test_rows == len(scored)
    assert found.test_rmse == pytest.approx(math.sqrt(errors / len(scored)))
    assert found.test_r2 == pytest.approx(1 - errors / spread) and found.test_r2 > 0
    assert spark.read.parquet(f"{out}/profile").count()
    assert sum(r.importance for r in spark.read.parquet(f"{out}/model_report").collect()) == pytest.approx(1)


def test_next_year_is_scored_whole(spark, sf0001):
    rows = cleaned.complete_flight_rows(spark, sf0001).select("Year", "Month", "DepDelay", "ArrDelay").collect()
    latest, months = max(r.Year for r in rows), defaultdict(list)
    for r in rows:
        if r.Year == latest:
            months[r.Month].append(r)
    out = fresh_dir(spark, "forecasts")
    found = {r.Month: r for r in model.next_year_delay_forecast(spark, sf0001, out, **GRID).collect()}
    assert found.keys() == months.keys()
    for month, flights in months.items():
        n = len(flights)
        assert found[month].n_rows == n
        assert found[month].mean_arr_delay == pytest.approx(sum(r.ArrDelay for r in flights) / n)
        assert found[month].depdelay_rmse == pytest.approx(math.sqrt(sum((r.DepDelay - r.ArrDelay) ** 2 for r in flights) / n))
    scored = spark.read.parquet(out).collect()
    mean = sum(r.label for r in scored) / len(scored)
    assert sum((r.label - r.prediction) ** 2 for r in scored) < sum((r.label - mean) ** 2 for r in scored)
