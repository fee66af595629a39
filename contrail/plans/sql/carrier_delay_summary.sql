-- Per carrier over distinct records: counts, mean arrival delay, on-time share.
WITH d AS (SELECT DISTINCT * FROM flight_rows),
p AS (SELECT upper(trim(UniqueCarrier)) AS carrier, Cancelled, Diverted,
             CASE WHEN Cancelled = 0 AND Diverted = 0 AND regexp_full_match(ArrDelay, '[+-]?[0-9]+(\.[0-9]+)?')
                  THEN CAST(ArrDelay AS DOUBLE) END AS arr
      FROM d),
g AS (SELECT carrier, count(*) AS flights,
             CAST(count(*) FILTER (WHERE Cancelled = 1) AS BIGINT) AS cancelled,
             CAST(count(*) FILTER (WHERE Diverted = 1) AS BIGINT) AS diverted,
             count(arr) AS n_arr, avg(arr) AS mean_arr_delay,
             avg(CASE WHEN arr IS NULL THEN NULL WHEN arr < 15 THEN 1.0 ELSE 0.0 END) AS on_time_share
      FROM p GROUP BY carrier)
SELECT g.carrier, c.description, flights, cancelled, diverted, n_arr, mean_arr_delay, on_time_share
FROM g LEFT JOIN carriers c ON c.code = g.carrier
