-- Departures and arrivals per airport and day.
WITH d AS (SELECT DISTINCT * FROM flight_rows WHERE Cancelled = 0),
f AS (SELECT *, try_cast(CAST(Year AS VARCHAR) || '-' || CAST(Month AS VARCHAR) || '-' || CAST(DayofMonth AS VARCHAR) AS DATE) AS flight_date FROM d),
e AS (SELECT upper(trim(Origin)) AS airport, flight_date, 1 AS dep, 0 AS arr FROM f WHERE flight_date IS NOT NULL
      UNION ALL
      SELECT upper(trim(Dest)), flight_date, 0, CASE WHEN Diverted = 0 THEN 1 ELSE 0 END FROM f WHERE flight_date IS NOT NULL)
SELECT airport, flight_date, CAST(sum(dep) AS BIGINT) AS departures, CAST(sum(arr) AS BIGINT) AS arrivals,
       CAST(sum(dep) + sum(arr) AS BIGINT) AS movements
FROM e GROUP BY 1, 2 HAVING sum(dep) + sum(arr) > 0
