-- Flights, cancellations and diversions per day and carrier.
SELECT Year, Month, DayofMonth, upper(trim(UniqueCarrier)) AS carrier, count(*) AS flights,
       CAST(count(*) FILTER (WHERE Cancelled = 1) AS BIGINT) AS cancelled,
       CAST(count(*) FILTER (WHERE Diverted = 1) AS BIGINT) AS diverted
FROM flight_rows GROUP BY 1, 2, 3, 4
