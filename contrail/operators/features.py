"""Feature encoding for the delay model: equal-width distance bins, hours of
hhmm times, frequency-ranked category levels with one-hot slots, and the
layout of the assembled feature vector.

The one-hot layout is computed as a small table (one row per category level,
bounded by the columns' cardinality, not by the row count) instead of
materialising a wide sparse vector per row; the model later builds only the
slots it selects.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml.feature import Bucketizer, StringIndexerModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions import hhmm_hour
from contrail.operators.cleaning import present

N_DISTANCE_BINS = 6

# Scalar inputs in slot order; the three clock times become hours and the
# distance becomes its bin index, DisType.
SCALAR_SLOTS = ("DepTime", "CRSDepTime", "CRSArrTime", "CRSElapsedTime", "DepDelay", "TaxiOut", "DisType")
HOUR_COLUMNS = ("DepTime", "CRSDepTime", "CRSArrTime")

# Categorical inputs in block order; each is one-hot encoded by frequency rank.
CATEGORICAL_COLUMNS = ("Origin", "Dest", "Year", "Month", "DayofMonth", "DayOfWeek", "DayOfYear", "UniqueCarrier")


# --- distance bins -------------------------------------------------------------

def equal_width_edges(lo_value: float, hi_value: float, n: int = N_DISTANCE_BINS) -> list[float]:
    """Edges of ``n`` equal-width bins: lo = floor(min), hi = floor(max + 1),
    edge i = lo + i * (hi - lo) / n for i = 0..n."""
    lo, hi = math.floor(lo_value), math.floor(hi_value + 1)
    width = (hi - lo) / n
    return [lo + i * width for i in range(n + 1)]


def fit_distance_bins(df: DataFrame, column: str = "Distance", n: int = N_DISTANCE_BINS) -> list[float]:
    """Bin edges fitted on ``df`` (one min/max aggregate)."""
    row = df.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).first()
    if row["lo"] is None:
        raise ValueError(f"cannot fit bins: {column} has no values")
    return equal_width_edges(row["lo"], row["hi"], n)


def distance_bucketizer(edges: Sequence[float], column: str = "Distance", out: str = "DisType") -> Bucketizer:
    """Bins [lower, upper), the last one closed. The outer edges are opened to
    ±infinity so that rows outside the fitted range (unseen data) still land
    in the first or last bin."""
    splits = [-math.inf, *edges[1:-1], math.inf]
    return Bucketizer(splits=splits, inputCol=column, outputCol=out, handleInvalid="keep")


def edges_table(spark, edges: Sequence[float]) -> DataFrame:
    rows = [(i, float(edges[i]), float(edges[i + 1])) for i in range(len(edges) - 1)]
    return spark.createDataFrame(rows, "bucket int, lower double, upper double")


# --- category levels -------------------------------------------------------------

def level_text(df: DataFrame, column: str) -> Column:
    """A categorical value as text: integers as plain digits, strings unchanged."""
    return F.col(column).cast("string")


def category_index(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """(column_name, value, n_rows, idx): each level's count and frequency rank
    (0 = most frequent, ties by text in byte order, so '10' precedes '9').

    The rank window is partitioned by column over the already-counted levels,
    so each window holds one column's distinct values, never raw rows.
    """
    columns = present(df, columns or CATEGORICAL_COLUMNS)
    pairs = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), level_text(df, c).alias("value")) for c in columns
    ])))
    counts = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n_rows"))
    w = Window.partitionBy("column_name").orderBy(F.col("n_rows").desc(), F.col("value").asc())
    return counts.withColumn("idx", (F.row_number().over(w) - 1).cast("int"))


def one_hot_levels(index: DataFrame) -> DataFrame:
    """(column_name, value, width, slot): k levels take k - 1 slots; the last
    ranked level encodes as all zeros (slot NULL)."""
    k = F.count(F.lit(1)).over(Window.partitionBy("column_name"))
    return (index.withColumn("width", (k - 1).cast("int"))
            .select("column_name", "value", "width",
                    F.when(F.col("idx") < F.col("width"), F.col("idx")).cast("int").alias("slot")))


# --- feature layout --------------------------------------------------------------

@dataclass
class Slot:
    slot: int
    source_column: str
    level: str | None = None

    def expression(self) -> Column:
        """The slot's value for one row of the encoded table."""
        if self.level is None:
            return F.col(self.source_column).cast("double")
        return (F.col(self.source_column).cast("string") == F.lit(self.level)).cast("double")


@dataclass
class FeatureLayout:
    """Fitted encoding: bin edges, category levels per column, and the slot
    order of the full feature vector."""

    edges: list[float]
    levels: dict[str, list[str]] = field(default_factory=dict)
    slots: list[Slot] = field(default_factory=list)

    def table(self, spark) -> DataFrame:
        rows = [(s.slot, s.source_column, s.level) for s in self.slots]
        return spark.createDataFrame(rows, "slot int, source_column string, level string")


def encode_scalars(df: DataFrame, edges: Sequence[float]) -> DataFrame:
    """Hours for the clock columns and DisType for the distance; other columns
    unchanged."""
    out = df.withColumns({c: hhmm_hour(c) for c in present(df, HOUR_COLUMNS)})
    if "Distance" in df.columns:
        out = distance_bucketizer(edges).transform(out).drop("Distance")
    return out


def fit_layout(complete: DataFrame) -> FeatureLayout:
    """Fit bins and level rankings on ``complete`` and lay out the slots.

    The level lists come back to the driver; they are as long as the number of
    distinct levels of the categorical columns (a few hundred airports, 366
    days), the same information a fitted StringIndexer holds.
    """
    edges = fit_distance_bins(complete) if "Distance" in complete.columns else []
    index = category_index(complete).collect()
    levels: dict[str, list[tuple[int, str]]] = {}
    for r in index:
        levels.setdefault(r["column_name"], []).append((r["idx"], r["value"]))
    return lay_out(complete.columns, edges, {c: [v for _, v in sorted(levels[c])] for c in levels})


def lay_out(columns: Sequence[str], edges: Sequence[float], ordered: dict[str, list[str]]) -> FeatureLayout:
    """The slots of a table with these columns, fitted bins and levels by rank."""
    slots: list[Slot] = []
    scalars = [c for c in SCALAR_SLOTS if c in columns or (c == "DisType" and edges)]
    for c in scalars:
        slots.append(Slot(len(slots), c))
    for c in CATEGORICAL_COLUMNS:
        if c not in ordered:
            continue
        for value in ordered[c][:-1]:
            slots.append(Slot(len(slots), c, value))
    return FeatureLayout(edges=list(edges), levels=ordered, slots=slots)


def slot_values(encoded: DataFrame, layout: FeatureLayout, slots: Sequence[int]) -> Column:
    """Vector of the chosen slots, in the given order."""
    exprs = [layout.slots[s].expression() for s in slots]
    return array_to_vector(F.array(*exprs))


def sparse_features(complete: DataFrame, layout: FeatureLayout, label: str) -> DataFrame:
    """Each row's ``label`` and full feature vector, as the ``slots`` that are not
    zero, ascending, and their ``values``. Levels that the layout doesn't know
    have no slot."""
    encoded = encode_scalars(complete, layout.edges)
    first: dict[str, int] = {}
    for s in layout.slots:
        first.setdefault(s.source_column, s.slot)
    blocks = [c for c in CATEGORICAL_COLUMNS if c in first]
    if blocks:
        encoded = StringIndexerModel.from_arrays_of_labels(
            [layout.levels[c] for c in blocks], inputCols=blocks, outputCols=[f"{c}_rank" for c in blocks], handleInvalid="keep").transform(encoded)

    def entry(slot, value) -> Column:
        return F.struct(slot.cast("int").alias("slot"), value.cast("double").alias("value"))

    entries = [entry(F.lit(s.slot), F.col(s.source_column)) for s in layout.slots if s.level is None]
    for c in blocks:
        rank = F.col(f"{c}_rank")
        entries.append(entry(first[c] + rank, (rank < len(layout.levels[c]) - 1).cast("int")))
    filled = F.filter(F.array(*entries), lambda e: e["value"] != 0)
    return (encoded.select(F.col(label).cast("double").alias("label"), filled.alias("filled"))
            .select("label", F.col("filled.slot").alias("slots"), F.col("filled.value").alias("values")))
