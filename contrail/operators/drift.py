"""How far the latest year's rows differ from the earlier ones, per column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def column_drift(rows: DataFrame, period: str, numeric: Sequence[str]) -> DataFrame:
    """Compare the rows of the greatest ``period`` with all earlier ones, one
    result row per other column.

    ``distance`` runs from 0 (alike) to 1: for ``numeric`` columns the largest
    gap between the two cumulative distributions, for the others half the sum
    of the gaps between the shares of each value. It is NULL if either part has
    no value. ``unseen_rows`` counts latest rows whose value is new. A single
    period gives no rows.

    Rows are counted per value first, so the sorted windows hold a column's
    distinct values, not its rows.
    """
    last = rows.agg(F.max(period)).first()[0]
    nothing = F.lit(None)
    cells = rows.select((F.col(period) == F.lit(last)).alias("latest"), F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 (F.col(c) if c in numeric else nothing).cast("double").alias("number"),
                 (nothing if c in numeric else F.col(c)).cast("string").alias("text"))
        for c in rows.columns if c != period])))
    counts = (cells.groupBy("column_name", "number", "text")
              .agg(F.count_if(~F.col("latest")).alias("before"), F.count_if("latest").alias("latest"))
              .withColumn("known", F.col("number").isNotNull() | F.col("text").isNotNull()))

    column = Window.partitionBy("column_name", "known")
    up_to = column.orderBy("number").rangeBetween(Window.unboundedPreceding, Window.currentRow)

    def gap(window=None):
        before, latest = (F.try_divide(F.sum(c).over(window) if window else F.col(c), F.sum(c).over(column))
                          for c in ("before", "latest"))
        return F.when(F.col("known"), F.abs(before - latest))

    compared = counts.withColumns({"share_gap": gap(), "cumulative_gap": gap(up_to)})
    missing = ~F.col("known")
    return (compared.groupBy("column_name")
            .agg(F.sum("before").alias("n_before"),
                 F.try_divide(F.sum(F.when(missing, F.col("before")).otherwise(0)), F.sum("before")).alias("null_share_before"),
                 F.try_divide(F.sum(F.when(missing, F.col("latest")).otherwise(0)), F.sum("latest")).alias("null_share_latest"),
                 F.sum(F.when(F.col("known") & (F.col("before") == 0), F.col("latest")).otherwise(0)).alias("unseen_rows"),
                 F.when(F.col("column_name").isin(*numeric), F.max("cumulative_gap"))
                 .otherwise(F.sum("share_gap") / 2).alias("distance"))
            .where("n_before > 0").drop("n_before"))
