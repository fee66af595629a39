-- Late departures after late versus on-time arrivals of the same aircraft, per carrier.
WITH d AS (SELECT DISTINCT * FROM flight_rows WHERE Cancelled = 0 AND TailNum IN (SELECT tailnum FROM planes)),
l AS (SELECT *, upper(trim(Origin)) AS origin_t, upper(trim(UniqueCarrier)) AS carrier,
             CASE WHEN regexp_full_match(DepDelay, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(DepDelay AS DOUBLE) END AS dep,
             CASE WHEN regexp_full_match(ArrDelay, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(ArrDelay AS DOUBLE) END AS arr
      FROM d),
t AS (SELECT carrier, dep, lag(arr) OVER (PARTITION BY TailNum, Year, Month, DayofMonth
             ORDER BY CRSDepTime, FlightNum, origin_t, DayOfWeek NULLS FIRST, DepTime NULLS FIRST, ArrTime NULLS FIRST,
                      CRSArrTime NULLS FIRST, UniqueCarrier NULLS FIRST, ActualElapsedTime NULLS FIRST,
                      CRSElapsedTime NULLS FIRST, AirTime NULLS FIRST, ArrDelay NULLS FIRST, DepDelay NULLS FIRST,
                      Origin NULLS FIRST, Dest NULLS FIRST, Distance NULLS FIRST, TaxiIn NULLS FIRST, TaxiOut NULLS FIRST,
                      Cancelled NULLS FIRST, CancellationCode NULLS FIRST, Diverted NULLS FIRST, CarrierDelay NULLS FIRST,
                      WeatherDelay NULLS FIRST, NASDelay NULLS FIRST, SecurityDelay NULLS FIRST,
                      LateAircraftDelay NULLS FIRST) AS prev
      FROM l),
g AS (SELECT carrier, count(*) AS legs,
             count(*) FILTER (WHERE prev >= 15) AS after_late,
             count(*) FILTER (WHERE prev >= 15 AND dep >= 15) AS late_after_late,
             count(*) FILTER (WHERE prev < 15) AS after_on_time,
             count(*) FILTER (WHERE prev < 15 AND dep >= 15) AS late_after_on_time
      FROM t WHERE prev IS NOT NULL AND dep IS NOT NULL GROUP BY carrier)
SELECT carrier, legs, after_late, late_after_late, after_on_time, late_after_on_time,
       CASE WHEN after_late > 0 THEN late_after_late / after_late END AS p_late_after_late,
       CASE WHEN after_on_time > 0 THEN late_after_on_time / after_on_time END AS p_late_after_on_time
FROM g
