-- Departures and disrupted departures per airport and day, and over the 28 days before.
WITH d AS (SELECT DISTINCT * FROM flight_rows),
f AS (
    SELECT upper(trim(Origin)) AS airport,
           try_cast(CAST(Year AS VARCHAR) || '-' || CAST(Month AS VARCHAR) || '-' || CAST(DayofMonth AS VARCHAR) AS DATE) AS flight_date,
           Cancelled, CASE WHEN regexp_full_match(DepDelay, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(DepDelay AS DOUBLE) END AS delay
    FROM d
),
daily AS (
    SELECT airport, flight_date, count(*) AS departures, count(*) FILTER (WHERE Cancelled = 1 OR delay >= 15) AS disrupted
    FROM f WHERE flight_date IS NOT NULL AND (Cancelled = 1 OR (Cancelled = 0 AND delay IS NOT NULL))
    GROUP BY ALL
),
p AS (
    SELECT a.airport, a.flight_date, a.departures, a.disrupted,
           CAST(coalesce(sum(b.departures), 0) AS BIGINT) AS prior_departures, CAST(coalesce(sum(b.disrupted), 0) AS BIGINT) AS prior_disrupted
    FROM daily a LEFT JOIN daily b ON a.airport = b.airport AND b.flight_date BETWEEN a.flight_date - 28 AND a.flight_date - 1
    GROUP BY ALL
)
SELECT *, CASE WHEN prior_disrupted > 0 THEN (disrupted / departures) / (prior_disrupted / prior_departures) END AS lift FROM p
