-- Mean departure delay per origin and scheduled hour, flown flights.
WITH d AS (SELECT DISTINCT * FROM flight_rows WHERE Cancelled = 0)
SELECT upper(trim(Origin)) AS origin, CAST(trunc(CRSDepTime / 100) AS INTEGER) AS hour, count(*) AS flights,
       count(dep) AS n_dep, avg(dep) AS mean_dep_delay
FROM (SELECT *, CASE WHEN regexp_full_match(DepDelay, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(DepDelay AS DOUBLE) END AS dep FROM d)
GROUP BY 1, 2
