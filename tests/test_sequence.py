"""Range-sliced previous/next rows agree with the single-window form."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from contrail.operators.sequence import neighbours_in_order


def _rows():
    rnd = random.Random(7)
    rows = []
    # One hot group holding most of the rows, so it spans many slices.
    for i in range(3000):
        rows.append(("HOT", 1, rnd.randint(0, 2359), i % 17, float(i % 50)))
    for g in range(40):
        for i in range(rnd.randint(1, 6)):
            rows.append((f"T{g}", g % 3, rnd.randint(0, 2359), i, None if i % 4 == 0 else float(i)))
    # Odd rows: null group keys, null order keys and exact duplicates.
    rows += [(None, 1, 100, 1, 5.0), (None, 1, 100, 1, 5.0), ("T1", None, None, None, 2.0),
             ("T1", None, 50, 2, None), ("HOT", 1, None, 3, 9.0), ("HOT", 1, 700, 4, 1.0), ("HOT", 1, 700, 4, 1.0)]
    return rows


def test_matches_single_window(spark):
    df = spark.createDataFrame(_rows(), "tail string, day int, dep int, flight int, delay double")
    order = [F.col("dep").asc(), F.col("flight").asc(), F.col("delay").asc()]
    got = neighbours_in_order(df, ["tail", "day"], order,
                              previous={"prev_delay": F.col("delay")},
                              following={"next_dep": F.col("dep"), "next_flight": F.col("flight")},
                              position="pos", slices=16)
    w = Window.partitionBy("tail", "day").orderBy(*order)
    want = df.select("*", F.lag("delay").over(w).alias("prev_delay"),
                     F.lead("dep").over(w).alias("next_dep"), F.lead("flight").over(w).alias("next_flight"),
                     F.row_number().over(w).alias("pos"))
    assert got.columns == want.columns
    assert got.count() == df.count()
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_hot_group_spans_slices(spark):
    df = spark.createDataFrame(_rows(), "tail string, day int, dep int, flight int, delay double")
    keys = [F.col("tail").asc(), F.col("day").asc(), F.col("dep").asc(), F.col("flight").asc()]
    slices = (df.repartitionByRange(16, *keys).where(F.col("tail") == "HOT")
              .select(F.spark_partition_id().alias("s")).distinct().count())
    assert slices > 4


def test_only_the_columns_asked_for_are_kept(spark):
    rows = [("a", i // 2, i, f"note {i}") for i in range(40)]
    df = spark.createDataFrame(rows, "g string, minute int, tie int, note string").repartition(5)
    found = neighbours_in_order(df, ["g"], [F.col("minute").asc(), F.col("tie").asc()], previous={"before": F.col("tie")},
                                position="place", slices=4, keep=["note"])
    assert found.columns == ["note", "before", "place"]
    assert {tuple(r) for r in found.collect()} == {(f"note {i}", i - 1 if i else None, i + 1) for i in range(40)}
