-- Carriers ranked within each month by mean arrival delay.
WITH d AS (SELECT DISTINCT * FROM flight_rows WHERE Cancelled = 0 AND Diverted = 0
           AND regexp_full_match(ArrDelay, '[+-]?[0-9]+(\.[0-9]+)?')),
g AS (SELECT Year, Month, upper(trim(UniqueCarrier)) AS carrier, count(*) AS flights,
             avg(CAST(ArrDelay AS DOUBLE)) AS mean_arr_delay FROM d GROUP BY 1, 2, 3)
SELECT *, CAST(row_number() OVER (PARTITION BY Year, Month ORDER BY mean_arr_delay, carrier) AS INTEGER) AS rank FROM g
