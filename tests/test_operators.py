"""Edge cases of the scalar functions, cleaning, profiling, selection and
metrics, on small frames built here."""

import math

import pytest

from contrail.functions import day_of_year, hhmm_hour, parse_decimal
from contrail.operators import cleaning
from contrail.operators.features import  distance_bucketizer, equal_width_edges
from contrail.operators.model import regression_metrics


def test_parse_decimal(spark):
    df = spark.createDataFrame([("5",), ("NA",), ("",), (None,), ("12.0",), (" 12",), ("-3.5",), ("?",), ("1e3",)],
                               "x string")
    got = [r[0] for r in df.select(parse_decimal("x")).collect()]
    assert got == [5.0, None, None, None, 12.0, None, -3.5, None, None]


def test_day_of_year(spark):
    df = spark.createDataFrame([(2008, 12, 31), (2007, 2, 29), (2008, None, 3), (2007, 4, 31), (2008, 2, 29)],
                               "y int, m int, d int")
    got = [r[0] for r in df.select(day_of_year("y", "m", "d")).collect()]
    assert got == [366, None, None, None, 60]


def test_hhmm_hour(spark):
    df = spark.createDataFrame([(59.0,), (1959.0,), (2400.0,), (None,)], "t double")
    assert [r[0] for r in df.select(hhmm_hour("t")).collect()] == [0, 19, 24, None]


def test_drop_incomplete_rows_counts_nan(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (None,)], "x double")
    assert cleaning.drop_incomplete_rows(df).count() == 1


def test_pruning(spark):
    df = spark.createDataFrame([(None, 7, 1), (None, None, 2)], "a int, b int, c int")
    all_null, constant = cleaning.prunable_columns(df, protect=())
    assert all_null == ["a"] and constant == ["b"]
    empty = df.where("c > 10")
    assert cleaning.prunable_columns(empty, protect=()) == ([], [])


def test_pruning_protects_target(spark):
    df = spark.createDataFrame([(1.0, 5), (1.0, 6)], "ArrDelay double, c int")
    assert cleaning.prunable_columns(df) == ([], [])


def test_bins(spark):
    edges = equal_width_edges(0.0, 19.0, 2)
    assert edges == [0, 10.0, 20.0]
    df = spark.createDataFrame([(0.0,), (10.0,), (20.0,), (21.0,), (-5.0,)], "Distance double")
    got = [r[0] for r in distance_bucketizer(edges).transform(df).select("DisType").collect()]
    assert got == [0.0, 1.0, 1.0, 1.0, 0.0]


def _brute_chi_square(values, labels):
    n = len(values)
    cells, r, c = {}, {}, {}
    for v, y in zip(values, labels):
        cells[(v, y)] = cells.get((v, y), 0) + 1
        r[v] = r.get(v, 0) + 1
        c[y] = c.get(y, 0) + 1
    s = sum(o * o / (r[v] * c[y]) for (v, y), o in cells.items())
    return n * (s - 1), (len(r) - 1) * (len(c) - 1)


def test_regression_metrics(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 2.0), (3.0, 2.0), (6.0, 4.0)], "label double, prediction double")
    r = regression_metrics(df).first()
    assert r.rmse == pytest.approx(1.224745, abs=1e-6)
    assert r.r2 == pytest.approx(0.571429, abs=1e-6)
    const = spark.createDataFrame([(1.0, 2.0), (1.0, 1.0)], "label double, prediction double")
    assert regression_metrics(const).first().r2 is None


def test_clean_flights_resolves_day_spelling(spark):
    cols = ", ".join(f"{c} {'int' if c in cleaning.FLIGHT_INT_COLUMNS else 'string'}"
                     for c in cleaning.FLIGHT_COLUMNS).replace("DayofMonth", "DayOfMonth")
    row = [2008, 2, 29, 5, "59", 30, "204", 130, "C1", 2, "N2", "65", "60", "44", "34", "29", "AAA", "CCC", 200,
           "6", "15", 0, "", 0, "29", "0", "5", "0", "0"]
    df = spark.createDataFrame([row], cols)
    out = cleaning.clean_flights(df).first()
    assert out["DayOfYear"] == 60 and out["ArrDelay"] == 34.0 and math.isclose(out["DepTime"], 59.0)


def test_single_purpose_pruning_operators(spark):
    df = spark.createDataFrame([(None, 7, 1), (None, None, 2)], "a int, b int, c int")
    assert cleaning.drop_all_null_columns(df, protect=()).columns == ["b", "c"]
    assert cleaning.drop_constant_columns(df, protect=()).columns == ["a", "c"]
    assert cleaning.prune_columns(df, protect=()).columns == ["c"]


def _flight(schema, **values):
    row = {f.name: None for f in schema.fields}
    row.update(Year=2008, Month=1, DayofMonth=5, DayOfWeek=6, Cancelled=0, Diverted=0, Distance=300)
    row.update(values)
    return row


def test_hub_propagation_links_next_leg_from_same_airport(spark, sf0001):
    import os
    from contrail.operators.delays import hub_propagation
    schema = spark.read.parquet(os.path.join(sf0001, "flight_rows.parquet")).schema
    causes = dict(CarrierDelay="10", WeatherDelay="0", NASDelay="5", SecurityDelay="0", LateAircraftDelay="25")
    rows = [
        # N1 flies AAA -> BBB -> CCC, then a leg from DDD (a gap in the record), then a diverted leg.
        _flight(schema, TailNum="N1", FlightNum=1, Origin="AAA", Dest="BBB", CRSDepTime=700, CRSArrTime=815,
                DepDelay="20", ArrDelay="40", **causes),
        _flight(schema, TailNum="N1", FlightNum=2, Origin="BBB", Dest="CCC", CRSDepTime=900, CRSArrTime=1030,
                DepDelay="30", ArrDelay="25", CarrierDelay="NA", WeatherDelay="0", NASDelay="0",
                SecurityDelay="0", LateAircraftDelay="25"),
        _flight(schema, TailNum="N1", FlightNum=3, Origin="DDD", Dest="BBB", CRSDepTime=1200, CRSArrTime=1310,
                DepDelay="5", ArrDelay="0", Diverted=1),
        # X9 is not in the registry: it counts as an arrival but never as a turnaround.
        _flight(schema, TailNum="X9", FlightNum=4, Origin="EEE", Dest="BBB", CRSDepTime=600, CRSArrTime=845,
                DepDelay="0", ArrDelay="20", **causes),
        _flight(schema, TailNum="X9", FlightNum=5, Origin="BBB", Dest="EEE", CRSDepTime=930, CRSArrTime=1100,
                DepDelay="50", ArrDelay="45"),
    ]
    records = spark.createDataFrame(rows, schema)
    planes = spark.createDataFrame([("N1",)], "tailnum string")
    out = {(r["airport"], r["hour"]): r.asDict() for r in hub_propagation(records, planes).collect()}
    bbb8 = out[("BBB", 8)]
    assert bbb8["attributed_arrivals"] == 2
    assert bbb8["cause_min"] == 80.0 and bbb8["late_aircraft_min"] == 50.0
    assert bbb8["late_aircraft_share"] == 50.0 / 80.0
    # Only N1's arrival at BBB links to a next leg out of BBB (FlightNum 2, 30 minutes late).
    assert bbb8["turnarounds"] == 1 and bbb8["mean_next_dep_delay"] == 30.0 and bbb8["late_next_departures"] == 1
    # CCC's arrival has an unparseable cause column and its next leg leaves from DDD: neither side counts it.
    assert ("CCC", 10) not in out
    # The diverted leg, the unregistered aircraft's legs and arrivals without causes add no other group.
    assert set(out) == {("BBB", 8)}
