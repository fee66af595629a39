-- Per arrival airport and scheduled arrival hour: late-aircraft share of the cause minutes, and the
-- departure delay of the same aircraft's next leg out of that airport.
WITH d AS (SELECT DISTINCT * FROM flight_rows),
a AS (SELECT upper(trim(Dest)) AS airport, CAST(trunc(CRSArrTime / 100) AS INTEGER) AS hour,
             count(*) AS attributed_arrivals,
             sum(0.0 + CAST(CarrierDelay AS DOUBLE) + CAST(WeatherDelay AS DOUBLE) + CAST(NASDelay AS DOUBLE)
                 + CAST(SecurityDelay AS DOUBLE) + CAST(LateAircraftDelay AS DOUBLE)) AS cause_min,
             sum(CAST(LateAircraftDelay AS DOUBLE)) AS late_aircraft_min
      FROM d
      WHERE Cancelled = 0 AND Diverted = 0
        AND regexp_full_match(CarrierDelay, '[+-]?[0-9]+(\.[0-9]+)?')
        AND regexp_full_match(WeatherDelay, '[+-]?[0-9]+(\.[0-9]+)?')
        AND regexp_full_match(NASDelay, '[+-]?[0-9]+(\.[0-9]+)?')
        AND regexp_full_match(SecurityDelay, '[+-]?[0-9]+(\.[0-9]+)?')
        AND regexp_full_match(LateAircraftDelay, '[+-]?[0-9]+(\.[0-9]+)?')
      GROUP BY 1, 2),
l AS (SELECT *, upper(trim(Origin)) AS origin_t,
             CASE WHEN regexp_full_match(DepDelay, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(DepDelay AS DOUBLE) END AS dep
      FROM d WHERE Cancelled = 0 AND TailNum IN (SELECT tailnum FROM planes)),
t AS (SELECT Diverted, upper(trim(Dest)) AS airport, CAST(trunc(CRSArrTime / 100) AS INTEGER) AS hour,
             lead(origin_t) OVER w AS next_origin, lead(dep) OVER w AS next_dep
      FROM l
      WINDOW w AS (PARTITION BY TailNum, Year, Month, DayofMonth
             ORDER BY CRSDepTime, FlightNum, origin_t, DayOfWeek NULLS FIRST, DepTime NULLS FIRST, ArrTime NULLS FIRST,
                      CRSArrTime NULLS FIRST, UniqueCarrier NULLS FIRST, ActualElapsedTime NULLS FIRST,
                      CRSElapsedTime NULLS FIRST, AirTime NULLS FIRST, ArrDelay NULLS FIRST, DepDelay NULLS FIRST,
                      Origin NULLS FIRST, Dest NULLS FIRST, Distance NULLS FIRST, TaxiIn NULLS FIRST, TaxiOut NULLS FIRST,
                      Cancelled NULLS FIRST, CancellationCode NULLS FIRST, Diverted NULLS FIRST, CarrierDelay NULLS FIRST,
                      WeatherDelay NULLS FIRST, NASDelay NULLS FIRST, SecurityDelay NULLS FIRST,
                      LateAircraftDelay NULLS FIRST)),
g AS (SELECT airport, hour, count(*) AS turnarounds, count(next_dep) AS n_next_dep,
             avg(next_dep) AS mean_next_dep_delay, count(*) FILTER (WHERE next_dep >= 15) AS late_next_departures
      FROM t WHERE Diverted = 0 AND next_origin = airport GROUP BY 1, 2)
SELECT coalesce(a.airport, g.airport) AS airport, coalesce(a.hour, g.hour) AS hour,
       coalesce(a.attributed_arrivals, 0) AS attributed_arrivals, a.cause_min, a.late_aircraft_min,
       CASE WHEN a.cause_min <> 0 THEN a.late_aircraft_min / a.cause_min END AS late_aircraft_share,
       coalesce(g.turnarounds, 0) AS turnarounds, coalesce(g.n_next_dep, 0) AS n_next_dep,
       g.mean_next_dep_delay, coalesce(g.late_next_departures, 0) AS late_next_departures
FROM a FULL JOIN g ON a.airport IS NOT DISTINCT FROM g.airport AND a.hour IS NOT DISTINCT FROM g.hour
