"""The chance that a flight arrives late, from its schedule alone."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StringIndexer, TargetEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions import hhmm_hour, tidy_code

#: A flight is late from this many minutes on.
LATE_MINUTES = 15
LEVELS = ("carrier", "origin", "dest", "month", "weekday", "departure_hour", "arrival_hour")
#: A level's share of late flights counts as much as the overall one once it has this many flights.
_SMOOTHING = 50.0
#: monotonically_increasing_id counts rows below this bit and partitions above it.
_ROW_BITS = 33


def schedule_facts(flights: DataFrame) -> DataFrame:
    """What is known of cleaned flights before the day, and ``late`` (0 or 1).
    Missing values become a level of their own."""
    levels = {"carrier": tidy_code("UniqueCarrier"), "origin": tidy_code("Origin"), "dest": tidy_code("Dest"), "month": F.col("Month"),
              "weekday": F.col("DayOfWeek"), "departure_hour": hhmm_hour("CRSDepTime"), "arrival_hour": hhmm_hour("CRSArrTime")}
    return flights.select(*(F.coalesce(levels[name].cast("string"), F.lit("")).alias(name) for name in LEVELS),
                          F.log1p(F.greatest(F.coalesce("Distance", F.lit(0.0)), F.lit(0.0))).alias("distance"),
                          (F.col("ArrDelay") >= LATE_MINUTES).cast("double").alias("late"))


def risk_model() -> Pipeline:
    """Logistic regression on the share of late flights of each level; levels
    unseen in training get the overall share."""
    index, share = ([f"{name}_{step}" for name in LEVELS] for step in ("index", "share"))
    return Pipeline(stages=[
        StringIndexer(inputCols=list(LEVELS), outputCols=index, handleInvalid="keep"),
        TargetEncoder(inputCols=index, outputCols=share, labelCol="late", targetType="binary", handleInvalid="keep", smoothing=_SMOOTHING),
        VectorAssembler(inputCols=[*share, "distance"], outputCol="schedule"),
        LogisticRegression(featuresCol="schedule", labelCol="late")])


def write_ranked(scored: DataFrame, by: str, out: str) -> DataFrame:
    """Write rows to ``out`` in ascending order of ``by`` and return them with
    ``position``, counted from 0 over all rows.

    Rows are sorted in range partitions, equal values spread over several; only
    one count per partition is needed to number them across partitions."""
    spark = scored.sparkSession
    (scored.withColumn("tie", F.rand(1)).repartitionByRange(by, "tie").sortWithinPartitions(by, "tie").drop("tie")
     .withColumn("place", F.monotonically_increasing_id()).write.mode("overwrite").parquet(out))
    rows = spark.read.parquet(out).withColumn("part", F.shiftright("place", _ROW_BITS))
    first, total = [], 0
    for part, count in sorted(map(tuple, rows.groupBy("part").count().collect())):
        first.append((part, total))
        total += count
    starts = F.broadcast(spark.createDataFrame(first, "part long, first long"))  # one row per partition
    return (rows.join(starts, "part").withColumn("position", F.col("first") + F.col("place") % (1 << _ROW_BITS))
            .drop("part", "first", "place"))


def late_share_by_tenth(flights: DataFrame, latest: int, out: str) -> DataFrame:
    """Learn from the flights before the year ``latest``, write the ``risk`` of
    each flight of that year to ``out``, and compare forecast and outcome in
    ten groups of equal size, from the lowest risks to the highest. If they
    can't be equal, the first ones have a row more."""
    model = risk_model().fit(schedule_facts(flights.where(F.col("Year") < latest)))
    scored = model.transform(schedule_facts(flights.where(F.col("Year") == latest)))
    ranked = write_ranked(scored.select(*LEVELS, "late", vector_to_array("probability")[1].alias("risk")), "risk", out)
    size, larger = divmod(ranked.count(), 10)
    in_larger = larger * (size + 1)
    tenth = F.when(F.col("position") < in_larger, F.floor(F.col("position") / (size + 1)))
    if size:
        tenth = tenth.otherwise(larger + F.floor((F.col("position") - in_larger) / size))
    return (ranked.groupBy((tenth + 1).cast("int").alias("tenth"))
            .agg(F.count("*").alias("n_rows"), F.avg("risk").alias("mean_risk"), F.avg("late").alias("late_share")))
