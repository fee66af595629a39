-- Cleaned model table: flown flights with a parsed arrival delay.
SELECT Year, Month, DayofMonth, DayOfWeek,
       CASE WHEN regexp_full_match(DepTime, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(DepTime AS DOUBLE) END AS DepTime,
       CRSDepTime,
       CAST(CRSArrTime AS DOUBLE) AS CRSArrTime,
       UniqueCarrier,
       CASE WHEN regexp_full_match(CRSElapsedTime, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(CRSElapsedTime AS DOUBLE) END AS CRSElapsedTime,
       CAST(ArrDelay AS DOUBLE) AS ArrDelay,
       CASE WHEN regexp_full_match(DepDelay, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(DepDelay AS DOUBLE) END AS DepDelay,
       Origin, Dest,
       CAST(Distance AS DOUBLE) AS Distance,
       CASE WHEN regexp_full_match(TaxiOut, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(TaxiOut AS DOUBLE) END AS TaxiOut,
       CAST(dayofyear(try_cast(CAST(Year AS VARCHAR) || '-' || CAST(Month AS VARCHAR) || '-' || CAST(DayofMonth AS VARCHAR) AS DATE)) AS INTEGER) AS DayOfYear
FROM flight_rows
WHERE Cancelled = 0 AND regexp_full_match(ArrDelay, '[+-]?[0-9]+(\.[0-9]+)?')
