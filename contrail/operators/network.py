"""The network of routes between airports."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions import tidy_code


def _transfers(routes: pd.DataFrame) -> pd.DataFrame:
    """Transfer counts of one month from its distinct routes."""
    places, ends = np.unique(routes[["origin", "dest"]].to_numpy(dtype=str), return_inverse=True)
    origin, dest = ends.reshape(-1, 2).T
    route = np.zeros((len(places), len(places)), np.float32)
    route[origin, dest] = 1
    apart = 1 - route
    np.fill_diagonal(apart, 0)
    only_way = apart * (route @ route == 1)

    def pairs(wanted):  # wanted pairs (a, b) with routes a → x and x → b, for each x
        return ((route.T @ wanted) * route).sum(axis=1, dtype=np.float64).astype(np.int64)

    return pd.DataFrame({"Year": routes["Year"].iloc[0], "Month": routes["Month"].iloc[0], "airport": places,
                         "destinations": route.sum(axis=1).astype(np.int64), "linked_pairs": pairs(apart), "sole_pairs": pairs(only_way)})


def transfer_airports(records: DataFrame) -> DataFrame:
    """Per month and airport: the destinations flown to, the airport pairs
    without a direct route that it links with one stop, and how many of these
    no other airport links.

    A route is there if one flight of the month was flown on it. Flights are
    reduced to distinct routes first; a task then holds a month's airports as a
    matrix, whatever the number of flights, and no pairs of routes are formed.
    """
    routes = (records.where("Cancelled = 0 AND Diverted = 0")
              .select("Year", "Month", tidy_code("Origin").alias("origin"), tidy_code("Dest").alias("dest"))
              .where("origin <> dest").distinct())
    return routes.groupBy("Year", "Month").applyInPandas(
        _transfers, "Year int, Month int, airport string, destinations long, linked_pairs long, sole_pairs long")
