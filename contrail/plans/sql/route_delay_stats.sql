-- Per directed route: operated flights, largest distance, mean arrival delay.
WITH d AS (SELECT DISTINCT * FROM flight_rows WHERE Cancelled = 0 AND Diverted = 0)
SELECT upper(trim(Origin)) AS origin, upper(trim(Dest)) AS dest, count(*) AS flights, max(Distance) AS max_distance,
       count(arr) AS n_arr, avg(arr) AS mean_arr_delay
FROM (SELECT *, CASE WHEN regexp_full_match(ArrDelay, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(ArrDelay AS DOUBLE) END AS arr FROM d)
GROUP BY 1, 2
