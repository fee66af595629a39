-- The twenty directed routes with the most flown flights.
WITH d AS (SELECT DISTINCT * FROM flight_rows WHERE Cancelled = 0),
r AS (SELECT upper(trim(Origin)) AS origin, upper(trim(Dest)) AS dest, count(*) AS flights FROM d GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY flights DESC, origin, dest) AS INTEGER) AS rank, origin, dest, flights
FROM r ORDER BY flights DESC, origin, dest LIMIT 20
