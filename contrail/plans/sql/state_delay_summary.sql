-- Departure delays per state of the origin airport.
WITH d AS (SELECT DISTINCT * FROM flight_rows WHERE Cancelled = 0),
f AS (SELECT upper(trim(Origin)) AS origin,
             CASE WHEN regexp_full_match(DepDelay, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(DepDelay AS DOUBLE) END AS dep
      FROM d)
SELECT a.state, count(*) AS flights, count(DISTINCT f.origin) AS airports, count(dep) AS n_dep, avg(dep) AS mean_dep_delay
FROM f LEFT JOIN airports a ON a.iata = f.origin
GROUP BY a.state
