"""Alerts for flights that never arrived, over stops and in any order, and the
risk of late arrivals."""
from pyspark.sql import functions as F

from contrail.operators.risk import write_ranked
from contrail.plans.model import late_arrival_risk
from contrail.session import fresh_dir


def test_risk_tells_late_flights_apart(spark, sf001):
    out = fresh_dir(spark, "risk")
    tenths = sorted(late_arrival_risk(spark, sf001, out).collect())
    sizes = [t.n_rows for t in tenths]
    assert [t.tenth for t in tenths] == list(range(1, 11))
    assert sizes == sorted(sizes, reverse=True) and sizes[0] - sizes[-1] <= 1
    risks = [t.mean_risk for t in tenths]
    assert risks == sorted(risks) and risks[0] >= 0 and risks[-1] <= 1
    stored = spark.read.parquet(out)
    assert stored.count() == sum(sizes)
    assert tenths[-1].late_share > stored.agg(F.avg("late")).first()[0]


def test_positions_follow_the_order(spark):
    rows = spark.range(1000).select((F.col("id") % 7).alias("value"))
    ranked = write_ranked(rows, "value", fresh_dir(spark, "ranked")).orderBy("position").collect()
    assert [r.position for r in ranked] == list(range(1000))
    assert [r.value for r in ranked] == sorted(r.value for r in ranked)
