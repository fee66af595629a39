-- Cleaned flights with the mean arrival delay of their origin, carrier and route over the 28 days before.
WITH w AS (
SELECT Year, Month, DayofMonth, DayOfWeek,
       CASE WHEN regexp_full_match(DepTime, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(DepTime AS DOUBLE) END AS DepTime,
       CRSDepTime,
       CAST(CRSArrTime AS DOUBLE) AS CRSArrTime,
       UniqueCarrier,
       CASE WHEN regexp_full_match(CRSElapsedTime, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(CRSElapsedTime AS DOUBLE) END AS CRSElapsedTime,
       CAST(ArrDelay AS DOUBLE) AS ArrDelay,
       CASE WHEN regexp_full_match(DepDelay, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(DepDelay AS DOUBLE) END AS DepDelay,
       Origin, Dest,
       CAST(Distance AS DOUBLE) AS Distance,
       CASE WHEN regexp_full_match(TaxiOut, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(TaxiOut AS DOUBLE) END AS TaxiOut,
       CAST(dayofyear(try_cast(CAST(Year AS VARCHAR) || '-' || CAST(Month AS VARCHAR) || '-' || CAST(DayofMonth AS VARCHAR) AS DATE)) AS INTEGER) AS DayOfYear
FROM flight_rows
WHERE Cancelled = 0 AND regexp_full_match(ArrDelay, '[+-]?[0-9]+(\.[0-9]+)?')
), d AS (
    SELECT *, try_cast(CAST(Year AS VARCHAR) || '-' || CAST(Month AS VARCHAR) || '-' || CAST(DayofMonth AS VARCHAR) AS DATE) AS day,
           upper(trim(Origin)) AS o, upper(trim(Dest)) AS t, upper(trim(UniqueCarrier)) AS c
    FROM w
)
SELECT Year, Month, DayofMonth, DayOfWeek, DepTime, CRSDepTime, CRSArrTime, UniqueCarrier, CRSElapsedTime, ArrDelay, DepDelay,
       Origin, Dest, Distance, TaxiOut, DayOfYear,
       CASE WHEN day IS NOT NULL THEN avg(ArrDelay) OVER (PARTITION BY o ORDER BY day RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING) END AS origin_prior_delay,
       CASE WHEN day IS NOT NULL THEN avg(ArrDelay) OVER (PARTITION BY c ORDER BY day RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING) END AS carrier_prior_delay,
       CASE WHEN day IS NOT NULL THEN avg(ArrDelay) OVER (PARTITION BY o, t ORDER BY day RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING) END AS route_prior_delay
FROM d
