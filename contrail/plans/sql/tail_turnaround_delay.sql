-- Each aircraft's legs of a day in schedule order with the previous leg's arrival delay.
WITH d AS (SELECT DISTINCT * FROM flight_rows WHERE Cancelled = 0 AND TailNum IN (SELECT tailnum FROM planes)),
l AS (SELECT *, upper(trim(Origin)) AS origin_t,
             CASE WHEN regexp_full_match(DepDelay, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(DepDelay AS DOUBLE) END AS dep,
             CASE WHEN regexp_full_match(ArrDelay, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(ArrDelay AS DOUBLE) END AS arr
      FROM d)
SELECT TailNum, Year, Month, DayofMonth,
       CAST(row_number() OVER w AS INTEGER) AS leg_no, CRSDepTime, FlightNum, origin_t AS origin,
       dep AS dep_delay, lag(arr) OVER w AS prev_arr_delay
FROM l
WINDOW w AS (PARTITION BY TailNum, Year, Month, DayofMonth
             ORDER BY CRSDepTime, FlightNum, origin_t, DayOfWeek NULLS FIRST, DepTime NULLS FIRST, ArrTime NULLS FIRST,
                      CRSArrTime NULLS FIRST, UniqueCarrier NULLS FIRST, ActualElapsedTime NULLS FIRST,
                      CRSElapsedTime NULLS FIRST, AirTime NULLS FIRST, ArrDelay NULLS FIRST, DepDelay NULLS FIRST,
                      Origin NULLS FIRST, Dest NULLS FIRST, Distance NULLS FIRST, TaxiIn NULLS FIRST, TaxiOut NULLS FIRST,
                      Cancelled NULLS FIRST, CancellationCode NULLS FIRST, Diverted NULLS FIRST, CarrierDelay NULLS FIRST,
                      WeatherDelay NULLS FIRST, NASDelay NULLS FIRST, SecurityDelay NULLS FIRST, LateAircraftDelay NULLS FIRST)
