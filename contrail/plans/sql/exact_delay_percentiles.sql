-- Nearest-rank median and 90th percentile of arrival delay per carrier.
WITH d AS (SELECT DISTINCT * FROM flight_rows WHERE Cancelled = 0 AND Diverted = 0
           AND regexp_full_match(ArrDelay, '[+-]?[0-9]+(\.[0-9]+)?')),
v AS (SELECT upper(trim(UniqueCarrier)) AS carrier, CAST(ArrDelay AS DOUBLE) AS arr FROM d),
r AS (SELECT carrier, arr, row_number() OVER (PARTITION BY carrier ORDER BY arr) AS rn,
             count(*) OVER (PARTITION BY carrier) AS n FROM v)
SELECT carrier, n, max(arr) FILTER (WHERE rn = ceil(0.5 * n)) AS p50, max(arr) FILTER (WHERE rn = ceil(0.9 * n)) AS p90
FROM r GROUP BY carrier, n
