"""What was known before each day: sums over the calendar days before it.

Rows are first added up per key and day. The sliding windows run over these
daily totals, whose number per key is bounded by the days, so one hub airport
with a tenth of all flights is a window of a few hundred rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions import calendar_date, parse_decimal, tidy_code

PRIOR_DAYS = 28
LATE_MINUTES = 15


def with_prior_sums(daily: DataFrame, keys: Sequence[str], day: str, sums: dict[str, str], days: int = PRIOR_DAYS) -> DataFrame:
    """Append, for each output name and column in ``sums``, the column's sum over
    the ``days`` calendar days before the row's ``day`` (a date), that day
    excluded; NULL if there are no rows. ``daily`` has one row per keys and day."""
    before = Window.partitionBy(*keys).orderBy(F.unix_date(day)).rangeBetween(-days, -1)
    return daily.withColumns({name: F.sum(column).over(before) for name, column in sums.items()})


def prior_delay_features(clean: DataFrame) -> DataFrame:
    """Cleaned flights with the mean arrival delay, over the 28 days before each
    flight's date, of its origin, its carrier and its route.

    Codes are compared trimmed and upper-cased. A mean is NULL without earlier
    flights or a real date. All three means are found for the distinct
    (day, route, carrier) groups, so the flights themselves are joined once.
    """
    marked = clean.withColumns({"_day": calendar_date("Year", "Month", "DayofMonth"), "_origin": tidy_code("Origin"),
                                "_dest": tidy_code("Dest"), "_carrier": tidy_code("UniqueCarrier")})
    group = ["_day", "_origin", "_dest", "_carrier"]
    groups = marked.where("_day IS NOT NULL").groupBy(*group).agg(F.sum("ArrDelay").alias("total"), F.count("*").alias("n"))
    found = groups
    for name, keys in {"origin": ["_origin"], "carrier": ["_carrier"], "route": ["_origin", "_dest"]}.items():
        daily = groups.groupBy("_day", *keys).agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
        prior = with_prior_sums(daily, keys, "_day", {"before": "total", "n_before": "n"})
        found = found.join(prior.select("_day", *keys, (F.col("before") / F.col("n_before")).alias(f"{name}_prior_delay")), ["_day", *keys])
    features = [f"{name}_prior_delay" for name in ("origin", "carrier", "route")]
    return marked.join(found.select(*group, *features), group, "left").select(*clean.columns, *features)


def disruption_days(records: DataFrame) -> DataFrame:
    """Per airport and day of distinct raw records: departures, how many were
    cancelled or left 15 or more minutes late, the same counts over the 28 days
    before, and lift, today's share of disrupted departures over theirs."""
    delay = parse_decimal("DepDelay")
    cancelled = F.col("Cancelled") == 1
    daily = (records.select(tidy_code("Origin").alias("airport"), calendar_date("Year", "Month", "DayofMonth").alias("flight_date"),
                            (cancelled | (delay >= LATE_MINUTES)).alias("late"), (cancelled | ((F.col("Cancelled") == 0) & delay.isNotNull())).alias("counts"))
             .where("counts AND flight_date IS NOT NULL").groupBy("airport", "flight_date")
             .agg(F.count("*").alias("departures"), F.count_if("late").alias("disrupted")))
    both = with_prior_sums(daily, ["airport"], "flight_date", {"prior_departures": "departures", "prior_disrupted": "disrupted"})
    both = both.withColumns({name: F.coalesce(name, F.lit(0)) for name in ("prior_departures", "prior_disrupted")})
    share, before = F.col("disrupted") / F.col("departures"), F.try_divide("prior_disrupted", "prior_departures")
    return both.withColumn("lift", F.try_divide(share, before))
