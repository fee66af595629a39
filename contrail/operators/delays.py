"""Delay statistics over distinct on-time records.

Every operator takes the distinct records (one row per distinct raw record,
see :func:`contrail.operators.quality.distinct_records`) and aggregates with
built-in functions only. Codes are compared trimmed and upper-cased.
Aggregations keyed by airport meet a hub that holds a tenth or more of all
rows; partial aggregation collapses it to one row per map partition before
the shuffle, and AQE splits any skewed reducer partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions import calendar_date, hhmm_hour, parse_decimal, tidy_code
from contrail.operators.cleaning import FLIGHT_COLUMNS
from contrail.operators.joins import broadcast_if_bounded
from contrail.operators.sequence import neighbours_in_order

CAUSE_COLUMNS = {
    "CarrierDelay": "carrier_min",
    "WeatherDelay": "weather_min",
    "NASDelay": "nas_min",
    "SecurityDelay": "security_min",
    "LateAircraftDelay": "late_aircraft_min",
}


def _flag(col: str, value: int = 1):
    return F.count_if(F.col(col) == value).cast("bigint")


def operated(records: DataFrame) -> DataFrame:
    """Flights that were neither cancelled nor diverted."""
    return records.where((F.col("Cancelled") == 0) & (F.col("Diverted") == 0))


def carrier_summary(records: DataFrame, carriers: DataFrame) -> DataFrame:
    """Per carrier: flights, cancellations, diversions, arrivals with a parsed
    delay, their mean delay and on-time share (delay under 15 minutes), with
    the carrier's name from the (small, broadcast) carrier table."""
    arr = parse_decimal("ArrDelay")
    counted = (F.col("Cancelled") == 0) & (F.col("Diverted") == 0) & arr.isNotNull()
    per_carrier = (records
                   .withColumn("carrier", tidy_code("UniqueCarrier"))
                   .groupBy("carrier")
                   .agg(F.count(F.lit(1)).alias("flights"),
                        _flag("Cancelled").alias("cancelled"),
                        _flag("Diverted").alias("diverted"),
                        F.count_if(counted).cast("bigint").alias("n_arr"),
                        F.avg(F.when(counted, arr)).alias("mean_arr_delay"),
                        F.avg(F.when(counted, (arr < 15).cast("double"))).alias("on_time_share")))
    names = broadcast_if_bounded(carriers.select(F.col("code").alias("carrier"), "description"))
    return (per_carrier.join(names, "carrier", "left")
            .select("carrier", "description", "flights", "cancelled", "diverted",
                    "n_arr", "mean_arr_delay", "on_time_share"))


def origin_hour_profile(records: DataFrame) -> DataFrame:
    """Mean departure delay per (origin, scheduled departure hour), flown
    flights only."""
    dep = parse_decimal("DepDelay")
    return (records.where(F.col("Cancelled") == 0)
            .select(tidy_code("Origin").alias("origin"), hhmm_hour("CRSDepTime").alias("hour"),
                    dep.alias("dep"))
            .groupBy("origin", "hour")
            .agg(F.count(F.lit(1)).alias("flights"), F.count("dep").alias("n_dep"),
                 F.avg("dep").alias("mean_dep_delay")))


def route_stats(records: DataFrame) -> DataFrame:
    """Per directed route: operated flights, largest distance and mean arrival
    delay over parsed delays."""
    arr = parse_decimal("ArrDelay")
    return (operated(records)
            .select(tidy_code("Origin").alias("origin"), tidy_code("Dest").alias("dest"),
                    "Distance", arr.alias("arr"))
            .groupBy("origin", "dest")
            .agg(F.count(F.lit(1)).alias("flights"), F.max("Distance").alias("max_distance"),
                 F.count("arr").alias("n_arr"), F.avg("arr").alias("mean_arr_delay")))


def monthly_cancellations(records: DataFrame) -> DataFrame:
    """Per (Year, Month, carrier): flights, cancellations, their rate and the
    cancellation causes A (carrier), B (weather), C (system), D (security)."""
    code = tidy_code("CancellationCode")
    cancelled = F.col("Cancelled") == 1
    aggs = [F.count(F.lit(1)).alias("flights"), F.count_if(cancelled).cast("bigint").alias("cancelled")]
    for letter in "ABCD":
        aggs.append(F.count_if(cancelled & (code == letter)).cast("bigint").alias(f"code_{letter.lower()}"))
    return (records.withColumn("carrier", tidy_code("UniqueCarrier"))
            .groupBy("Year", "Month", "carrier").agg(*aggs)
            .withColumn("cancel_rate", F.col("cancelled") / F.col("flights"))
            .select("Year", "Month", "carrier", "flights", "cancelled", "cancel_rate",
                    "code_a", "code_b", "code_c", "code_d"))


def cause_totals(records: DataFrame) -> DataFrame:
    """Minutes of late arrival by cause per (Year, Month, carrier), over rows
    where all five cause columns hold numbers."""
    parsed = {c: parse_decimal(c) for c in CAUSE_COLUMNS}
    attributed = F.lit(True)
    for expr in parsed.values():
        attributed = attributed & expr.isNotNull()
    df = (records.where(attributed)
          .select("Year", "Month", tidy_code("UniqueCarrier").alias("carrier"),
                  *[expr.alias(CAUSE_COLUMNS[c]) for c, expr in parsed.items()]))
    return (df.groupBy("Year", "Month", "carrier")
            .agg(F.count(F.lit(1)).alias("attributed"),
                 *[F.sum(name).alias(name) for name in CAUSE_COLUMNS.values()]))


def state_summary(records: DataFrame, airports: DataFrame) -> DataFrame:
    """Departure delays per state of the origin airport; unknown airports and
    airports without a state form the NULL group.

    Flights are first reduced to one row per origin code (a small table even
    at full scale), and only that is joined to the airport table, so the join
    never sees the raw volume.
    """
    dep = parse_decimal("DepDelay")
    per_origin = (records.where(F.col("Cancelled") == 0)
                  .select(tidy_code("Origin").alias("origin"), dep.alias("dep"))
                  .groupBy("origin")
                  .agg(F.count(F.lit(1)).alias("flights"), F.count("dep").alias("n_dep"),
                       F.sum("dep").alias("sum_dep")))
    states = broadcast_if_bounded(airports.select(F.col("iata").alias("origin"), "state"))
    return (per_origin.join(states, "origin", "left")
            .groupBy("state")
            .agg(F.sum("flights").cast("bigint").alias("flights"),
                 F.count(F.lit(1)).alias("airports"),
                 F.sum("n_dep").cast("bigint").alias("n_dep"),
                 F.try_divide(F.sum("sum_dep"), F.sum("n_dep")).alias("mean_dep_delay")))


def plane_age_delays(records: DataFrame, planes: DataFrame) -> DataFrame:
    """Mean arrival delay by aircraft age (flight Year minus the registry's
    build year, which must be four digits from 1900 to the flight's year)."""
    arr = parse_decimal("ArrDelay")
    built = (planes
             .select(F.col("tailnum").alias("TailNum"),
                     F.when(F.col("year").rlike(r"^[0-9]{4}$"), F.col("year").cast("int")).alias("built"))
             .where(F.col("built") >= 1900))
    flights = (operated(records)
               .select("TailNum", "Year", arr.alias("arr"))
               .where(F.col("arr").isNotNull()))
    return (flights.join(broadcast_if_bounded(built), "TailNum")
            .where(F.col("built") <= F.col("Year"))
            .groupBy((F.col("Year") - F.col("built")).alias("age"))
            .agg(F.count(F.lit(1)).alias("flights"), F.avg("arr").alias("mean_arr_delay")))


def aircraft_days(records: DataFrame, planes: DataFrame):
    """Flown legs of registered aircraft, the columns of an aircraft-day and
    the order of its legs by schedule (then flight number, origin and the
    remaining columns, so the order is total).

    Only tail numbers in the registry take part: placeholder tail numbers
    would chain unrelated flights into one large group.
    """
    known = broadcast_if_bounded(planes.select(F.col("tailnum").alias("TailNum")))
    legs = (records.where(F.col("Cancelled") == 0)
            .join(known, "TailNum", "left_semi")
            .withColumn("origin", tidy_code("Origin")))
    rest = [c for c in FLIGHT_COLUMNS if c not in ("TailNum", "Year", "Month", "DayofMonth",
                                                     "CRSDepTime", "FlightNum")]
    order = [F.col("CRSDepTime").asc(), F.col("FlightNum").asc(), F.col("origin").asc()] + \
            [F.col(c).asc() for c in rest]
    return legs, ["TailNum", "Year", "Month", "DayofMonth"], order


def tail_turnarounds(records: DataFrame, planes: DataFrame) -> DataFrame:
    """Each aircraft's legs of a day in schedule order, with the previous leg's
    arrival delay beside this leg's departure delay.

    The legs are range-partitioned on (aircraft, day, schedule order), so an
    aircraft-day with a large share of all rows is cut across many tasks;
    only the rows at the cuts take their neighbour from a small edge table.
    """
    legs, day, order = aircraft_days(records, planes)
    linked = neighbours_in_order(legs, day, order,
                                 previous={"prev_arr_delay": parse_decimal("ArrDelay")},
                                 position="leg_no",
                                 keep=[*day, "CRSDepTime", "FlightNum", "origin", "DepDelay", "UniqueCarrier"])
    return linked.select(
        "TailNum", "Year", "Month", "DayofMonth", "leg_no",
        "CRSDepTime", "FlightNum", "origin",
        parse_decimal("DepDelay").alias("dep_delay"),
        "prev_arr_delay",
        tidy_code("UniqueCarrier").alias("carrier"),
    )


def airport_movements(records: DataFrame) -> DataFrame:
    """Departures and arrivals per (airport, day): each flown flight counts as a
    departure at its origin and, unless diverted, an arrival at its destination."""
    flown = records.where(F.col("Cancelled") == 0).withColumn(
        "flight_date", calendar_date("Year", "Month", "DayofMonth")).where(F.col("flight_date").isNotNull())
    ends = flown.select("flight_date", F.inline(F.array(
        F.struct(tidy_code("Origin").alias("airport"), F.lit(1).alias("dep"), F.lit(0).alias("arr")),
        F.struct(tidy_code("Dest").alias("airport"), F.lit(0).alias("dep"),
                 (F.col("Diverted") == 0).cast("int").alias("arr")),
    )))
    return (ends.groupBy("airport", "flight_date")
            .agg(F.sum("dep").cast("bigint").alias("departures"),
                 F.sum("arr").cast("bigint").alias("arrivals"))
            .withColumn("movements", F.col("departures") + F.col("arrivals"))
            .where(F.col("movements") > 0))


def busiest_routes(records: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` directed routes with most flown flights, ties by origin then
    destination. The route table is already reduced by the aggregate, and the
    top-n runs as a per-partition heap (TakeOrderedAndProject)."""
    routes = (records.where(F.col("Cancelled") == 0)
              .groupBy(tidy_code("Origin").alias("origin"), tidy_code("Dest").alias("dest"))
              .agg(F.count(F.lit(1)).alias("flights")))
    top = routes.orderBy(F.col("flights").desc(), "origin", "dest").limit(n)
    w = Window.orderBy(F.col("flights").desc(), "origin", "dest")
    return top.select(F.row_number().over(w).alias("rank"), "origin", "dest", "flights")


def arrival_delays(records: DataFrame) -> DataFrame:
    """(carrier, arr): parsed arrival delays of operated flights."""
    return (operated(records)
            .select(tidy_code("UniqueCarrier").alias("carrier"), parse_decimal("ArrDelay").alias("arr"))
            .where(F.col("arr").isNotNull()))


def exact_percentiles(records: DataFrame) -> DataFrame:
    """Exact nearest-rank median and 90th percentile of arrival delay per
    carrier (the ⌈q·n⌉-th smallest value).

    Values are first counted per (carrier, delay) with a map-side partial
    aggregate, so a carrier with a quarter of all rows contributes one row per
    distinct delay, not per flight. A running sum over those counts finds each
    rank without sorting or buffering a carrier's raw rows in one task.
    """
    counts = arrival_delays(records).groupBy("carrier", "arr").agg(F.count(F.lit(1)).alias("k"))
    w = Window.partitionBy("carrier").orderBy("arr")
    ranked = (counts
              .withColumn("upto", F.sum("k").over(w.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("n", F.sum("k").over(Window.partitionBy("carrier"))))
    r50 = F.ceil(F.col("n") * 0.5)
    r90 = F.ceil(F.col("n") * 0.9)
    hit50 = (F.col("upto") >= r50) & (F.col("upto") - F.col("k") < r50)
    hit90 = (F.col("upto") >= r90) & (F.col("upto") - F.col("k") < r90)
    return (ranked.groupBy("carrier")
            .agg(F.first("n").alias("n"),
                 F.max(F.when(hit50, F.col("arr"))).alias("p50"),
                 F.max(F.when(hit90, F.col("arr"))).alias("p90")))


def carrier_month_rank(records: DataFrame) -> DataFrame:
    """Carriers ranked within each month by mean arrival delay (1 = lowest),
    ties by carrier code."""
    per = (operated(records)
           .select("Year", "Month", tidy_code("UniqueCarrier").alias("carrier"),
                   parse_decimal("ArrDelay").alias("arr"))
           .where(F.col("arr").isNotNull())
           .groupBy("Year", "Month", "carrier")
           .agg(F.count(F.lit(1)).alias("flights"), F.avg("arr").alias("mean_arr_delay")))
    w = Window.partitionBy("Year", "Month").orderBy("mean_arr_delay", "carrier")
    return per.withColumn("rank", F.row_number().over(w))


def approx_quantiles(df: DataFrame, group: str, value: str, probs, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of ``value`` per ``group`` with mergeable
    percentile sketches (rank error about 1/accuracy of the group size)."""
    q = F.percentile_approx(value, list(probs), accuracy)
    out = df.groupBy(group).agg(F.count(F.lit(1)).alias("n"), q.alias("__q"))
    return out.select(group, "n", *[F.col("__q")[i].alias(f"p{int(round(p * 100))}") for i, p in enumerate(probs)])


def carrier_concentration(records: DataFrame) -> DataFrame:
    """Per origin airport: flown departures, the number of carriers, the
    leading carrier's share and the Herfindahl-Hirschman index (sum of squared
    carrier shares, 1.0 for a single carrier).

    Departures are counted per (airport, carrier) first, so the second
    aggregate sees one row per carrier at each airport, however dominant the
    hub is.
    """
    per = (records.where(F.col("Cancelled") == 0)
           .groupBy(tidy_code("Origin").alias("airport"), tidy_code("UniqueCarrier").alias("carrier"))
           .agg(F.count(F.lit(1)).alias("n")))
    total = F.sum("n").over(Window.partitionBy("airport"))
    shares = per.withColumn("share", F.col("n") / total)
    return (shares.groupBy("airport")
            .agg(F.sum("n").alias("departures"), F.count(F.lit(1)).alias("carriers"),
                 F.max("share").alias("top_share"), F.sum(F.col("share") * F.col("share")).alias("hhi")))


def delay_propagation(turnarounds: DataFrame, late_minutes: float = 15.0) -> DataFrame:
    """Per carrier, among aircraft legs that follow an earlier leg the same day:
    how often a late departure follows a late arrival versus an on-time one.

    ``turnarounds`` is the output of :func:`tail_turnarounds` with the carrier
    of each leg. A leg is late when its delay is at least ``late_minutes``.
    """
    legs = turnarounds.where(F.col("prev_arr_delay").isNotNull() & F.col("dep_delay").isNotNull())
    prev_late = F.col("prev_arr_delay") >= late_minutes
    late = F.col("dep_delay") >= late_minutes
    out = (legs.groupBy("carrier")
           .agg(F.count(F.lit(1)).alias("legs"),
                F.count_if(prev_late).cast("bigint").alias("after_late"),
                F.count_if(prev_late & late).cast("bigint").alias("late_after_late"),
                F.count_if(~prev_late).cast("bigint").alias("after_on_time"),
                F.count_if(~prev_late & late).cast("bigint").alias("late_after_on_time")))
    return out.select(
        "carrier", "legs", "after_late", "late_after_late", "after_on_time", "late_after_on_time",
        F.try_divide(F.col("late_after_late").cast("double"), F.col("after_late")).alias("p_late_after_late"),
        F.try_divide(F.col("late_after_on_time").cast("double"), F.col("after_on_time")).alias("p_late_after_on_time"),
    )


def hub_propagation(records: DataFrame, planes: DataFrame, late_minutes: float = 15.0) -> DataFrame:
    """Per arrival airport and scheduled arrival hour: how much of the arriving
    delay is late-aircraft delay, and how late the same aircraft then leave.

    Arrival side, over operated flights whose five cause columns all parse:
    arrivals, total cause minutes, late-aircraft minutes and their share.
    Turnaround side, over registered aircraft only: each arrival is linked to
    the aircraft's next leg that day when that leg departs from the same
    airport; the count of such turnarounds, the mean departure delay of the
    next legs and how many of them leave ``late_minutes`` or more late.

    Both sides are aggregated on their own (map-side partial aggregates, so a
    hub with a third of all arrivals is one row per map task before the
    shuffle) and the two small per-(airport, hour) tables are joined.
    """
    parsed = {c: parse_decimal(c) for c in CAUSE_COLUMNS}
    attributed = F.lit(True)
    for expr in parsed.values():
        attributed = attributed & expr.isNotNull()
    arrivals = (operated(records).where(attributed)
                .select(tidy_code("Dest").alias("airport"), hhmm_hour("CRSArrTime").alias("hour"),
                        sum(parsed.values(), F.lit(0.0)).alias("cause_min"),
                        parsed["LateAircraftDelay"].alias("late_aircraft_min"))
                .groupBy("airport", "hour")
                .agg(F.count(F.lit(1)).alias("attributed_arrivals"),
                     F.sum("cause_min").alias("cause_min"),
                     F.sum("late_aircraft_min").alias("late_aircraft_min")))
    legs, day, order = aircraft_days(records, planes)
    linked = (neighbours_in_order(legs, day, order,
                                  following={"next_origin": F.col("origin"),
                                             "next_dep": parse_decimal("DepDelay")},
                                  keep=["Diverted", "Dest", "CRSArrTime"])
              .select("Diverted", tidy_code("Dest").alias("airport"), hhmm_hour("CRSArrTime").alias("hour"),
                      "next_origin", "next_dep")
              .where((F.col("Diverted") == 0) & (F.col("next_origin") == F.col("airport"))))
    turns = (linked.groupBy("airport", "hour")
             .agg(F.count(F.lit(1)).alias("turnarounds"),
                  F.count("next_dep").alias("n_next_dep"),
                  F.avg("next_dep").alias("mean_next_dep_delay"),
                  F.count_if(F.col("next_dep") >= late_minutes).cast("bigint").alias("late_next_departures")))
    a, t = arrivals.alias("a"), turns.alias("t")
    same = (F.col("a.airport").eqNullSafe(F.col("t.airport"))
            & F.col("a.hour").eqNullSafe(F.col("t.hour")))
    both = a.join(t, same, "full")
    return both.select(
        F.coalesce("a.airport", "t.airport").alias("airport"),
        F.coalesce("a.hour", "t.hour").alias("hour"),
        F.coalesce("attributed_arrivals", F.lit(0)).cast("bigint").alias("attributed_arrivals"),
        "cause_min", "late_aircraft_min",
        F.try_divide(F.col("late_aircraft_min"), F.col("cause_min")).alias("late_aircraft_share"),
        F.coalesce("turnarounds", F.lit(0)).cast("bigint").alias("turnarounds"),
        F.coalesce("n_next_dep", F.lit(0)).cast("bigint").alias("n_next_dep"),
        "mean_next_dep_delay",
        F.coalesce("late_next_departures", F.lit(0)).cast("bigint").alias("late_next_departures"),
    )
