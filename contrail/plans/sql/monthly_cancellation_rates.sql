-- Cancellation rate and causes per carrier and month.
WITH d AS (SELECT DISTINCT * FROM flight_rows)
SELECT Year, Month, upper(trim(UniqueCarrier)) AS carrier, count(*) AS flights,
       CAST(count(*) FILTER (WHERE Cancelled = 1) AS BIGINT) AS cancelled,
       count(*) FILTER (WHERE Cancelled = 1) / count(*) AS cancel_rate,
       CAST(count(*) FILTER (WHERE Cancelled = 1 AND upper(trim(CancellationCode)) = 'A') AS BIGINT) AS code_a,
       CAST(count(*) FILTER (WHERE Cancelled = 1 AND upper(trim(CancellationCode)) = 'B') AS BIGINT) AS code_b,
       CAST(count(*) FILTER (WHERE Cancelled = 1 AND upper(trim(CancellationCode)) = 'C') AS BIGINT) AS code_c,
       CAST(count(*) FILTER (WHERE Cancelled = 1 AND upper(trim(CancellationCode)) = 'D') AS BIGINT) AS code_d
FROM d GROUP BY 1, 2, 3
