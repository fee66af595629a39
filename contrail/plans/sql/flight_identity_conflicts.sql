-- Scheduled flights held by two or more distinct records.
WITH d AS (SELECT DISTINCT * FROM flight_rows)
SELECT Year, Month, DayofMonth, upper(trim(UniqueCarrier)) AS carrier, FlightNum,
       upper(trim(Origin)) AS origin, CRSDepTime, count(*) AS n_versions
FROM d GROUP BY ALL HAVING count(*) >= 2
