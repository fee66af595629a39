"""Neighbouring rows in a total order within groups, without one task per group.

A window ``partitionBy(group).orderBy(order)`` gives each group to a single
task. When one group is huge (a tail number wrongly repeated over a large share
of a day's flights, say), that task holds all of it. Here the rows are instead
range-partitioned on (group, order): Spark samples the keys and cuts the sorted
key space into slices of similar size, so a hot group spans many slices and
tasks. Previous/next values and positions are computed inside each slice with
an ordinary window, and only the rows at slice edges are then fixed from a
small broadcast table of slice edges (at most two rows per slice).

The sliced rows are checkpointed once to the session's shared work folder.
The slice edges and the rows are read from that one copy: a second plan of
the range shuffle (which column pruning would make narrower) samples its own
cut points and could place a group's rows in other slices, and a lost
executor then re-reads the checkpoint instead of re-sampling.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.session import work_root

_SLICE = "__slice"
_PLACE = "__place"
_RN = "__rn"
_N = "__n"


def neighbours_in_order(df: DataFrame, group: Sequence[str], order: Sequence[Column],
                        previous: dict[str, Column] | None = None,
                        following: dict[str, Column] | None = None,
                        position: str | None = None,
                        slices: int | None = None,
                        keep: Sequence[str] | None = None) -> DataFrame:
    """Add, to every row of ``df``, values of the previous and the following
    row of its group in ``order``, and optionally its 1-based position.

    ``order`` must be a total order within each group up to rows that are
    equal in every column (it is used both as the range-partitioning key and
    as the window order). ``previous`` maps an output name to the expression
    whose value is taken from the previous row (``lag``); ``following`` does
    the same for the next row (``lead``). The result equals the single-window
    form ``lag(expr).over(w)`` / ``lead(expr).over(w)`` / ``row_number()``.
    Of the other columns, those in ``keep`` are returned, by default all.
    """
    keep = list(df.columns if keep is None else keep)
    previous = previous or {}
    following = following or {}
    spark = df.sparkSession
    n = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c).asc() for c in group] + list(order)

    prev_src = {f"__p_{k}": v for k, v in zip(previous, previous.values())}
    next_src = {f"__f_{k}": v for k, v in zip(following, following.values())}
    base = df.select("*", *[v.alias(k) for k, v in {**prev_src, **next_src}.items()])
    work_root(spark)
    # Sorted once, a row's place stands for all columns of the order, which then
    # needn't be stored and shuffled again.
    ranged = (base.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
              .withColumns({_SLICE: F.spark_partition_id(), _PLACE: F.monotonically_increasing_id()})
              .select(*dict.fromkeys([*group, *keep]), *prev_src, *next_src, _SLICE, _PLACE)
              .checkpoint(eager=True))

    in_slice = Window.partitionBy(_SLICE, *group).orderBy(_PLACE)
    whole_slice = Window.partitionBy(_SLICE, *group)
    local = ranged.select(
        "*",
        F.row_number().over(in_slice).alias(_RN),
        F.count(F.lit(1)).over(whole_slice).alias(_N),
        *[F.lag(k).over(in_slice).alias(f"{k}_in") for k in prev_src],
        *[F.lead(k).over(in_slice).alias(f"{k}_in") for k in next_src],
    )

    # Only the first and the last group of a slice can continue into another
    # slice: take them from each slice's smallest and largest group key (one
    # row per slice), so the edge table has at most two rows per slice however
    # many groups there are.
    gkey = F.struct(*[F.col(c) for c in group])
    bounds = ranged.groupBy(_SLICE).agg(F.min(gkey).alias("__lo"), F.max(gkey).alias("__hi"))
    at_cut = (local.where((F.col(_RN) == 1) | (F.col(_RN) == F.col(_N)))
              .join(F.broadcast(bounds), _SLICE)
              .where(gkey.eqNullSafe(F.col("__lo")) | gkey.eqNullSafe(F.col("__hi"))))

    # Per cut (slice, group): its row count, its first row's values for the
    # slice before it and its last row's values for the slice after it.
    first_vals = F.struct(*[F.col(k) for k in next_src]) if next_src else F.lit(None)
    last_vals = F.struct(*[F.col(k) for k in prev_src]) if prev_src else F.lit(None)
    edges = (at_cut.groupBy(_SLICE, *group)
             .agg(F.max(_N).alias(_N),
                  F.max(F.when(F.col(_RN) == 1, first_vals)).alias("__first"),
                  F.max(F.when(F.col(_RN) == F.col(_N), last_vals)).alias("__last")))
    across = Window.partitionBy(*group).orderBy(_SLICE)
    edges = edges.select(
        _SLICE, *group,
        F.coalesce(F.sum(_N).over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__before"),
        F.lag("__last").over(across).alias("__last_before"),
        F.lead("__first").over(across).alias("__first_after"),
    )

    # At most two rows per slice, so the edge table is broadcast: the rows
    # stay where the slice windows left them.
    e = F.broadcast(edges).alias("e")
    same = F.col(f"l.{_SLICE}") == F.col(f"e.{_SLICE}")
    for c in group:
        same = same & F.col(f"l.{c}").eqNullSafe(F.col(f"e.{c}"))
    joined = local.alias("l").join(e, same, "left")

    is_first = F.col(f"l.{_RN}") == 1
    is_last = F.col(f"l.{_RN}") == F.col(f"l.{_N}")
    out = [F.col(f"l.{c}") for c in keep]
    for name, k in zip(previous, prev_src):
        out.append(F.when(is_first, F.col(f"e.__last_before.{k}")).otherwise(F.col(f"l.{k}_in")).alias(name))
    for name, k in zip(following, next_src):
        out.append(F.when(is_last, F.col(f"e.__first_after.{k}")).otherwise(F.col(f"l.{k}_in")).alias(name))
    if position:
        out.append((F.col(f"l.{_RN}") + F.coalesce(F.col("e.__before"), F.lit(0))).cast("int").alias(position))
    return joined.select(*out)
