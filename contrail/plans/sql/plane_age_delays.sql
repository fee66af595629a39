-- Mean arrival delay by aircraft age.
WITH d AS (SELECT DISTINCT * FROM flight_rows WHERE Cancelled = 0 AND Diverted = 0
           AND regexp_full_match(ArrDelay, '[+-]?[0-9]+(\.[0-9]+)?')),
p AS (SELECT tailnum, CAST(year AS INTEGER) AS built FROM planes WHERE regexp_full_match(year, '[0-9]{4}'))
SELECT CAST(d.Year - p.built AS INTEGER) AS age, count(*) AS flights, avg(CAST(d.ArrDelay AS DOUBLE)) AS mean_arr_delay
FROM d JOIN p ON p.tailnum = d.TailNum
WHERE p.built >= 1900 AND p.built <= d.Year
GROUP BY 1
