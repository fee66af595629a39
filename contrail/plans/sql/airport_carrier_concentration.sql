-- Departures, carriers, leading share and Herfindahl index per origin airport.
WITH d AS (SELECT DISTINCT * FROM flight_rows WHERE Cancelled = 0),
p AS (SELECT upper(trim(Origin)) AS airport, upper(trim(UniqueCarrier)) AS carrier, count(*) AS n FROM d GROUP BY 1, 2),
s AS (SELECT *, n / sum(n) OVER (PARTITION BY airport) AS share FROM p)
SELECT airport, CAST(sum(n) AS BIGINT) AS departures, count(*) AS carriers, max(share) AS top_share,
       sum(share * share) AS hhi
FROM s GROUP BY airport
