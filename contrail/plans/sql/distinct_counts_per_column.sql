-- Exact distinct non-null values per raw column.
UNPIVOT (SELECT count(DISTINCT Year) AS Year, count(DISTINCT Month) AS Month, count(DISTINCT DayofMonth) AS DayofMonth,
  count(DISTINCT DayOfWeek) AS DayOfWeek, count(DISTINCT DepTime) AS DepTime, count(DISTINCT CRSDepTime) AS CRSDepTime,
  count(DISTINCT ArrTime) AS ArrTime, count(DISTINCT CRSArrTime) AS CRSArrTime, count(DISTINCT UniqueCarrier) AS UniqueCarrier,
  count(DISTINCT FlightNum) AS FlightNum, count(DISTINCT TailNum) AS TailNum, count(DISTINCT ActualElapsedTime) AS ActualElapsedTime,
  count(DISTINCT CRSElapsedTime) AS CRSElapsedTime, count(DISTINCT AirTime) AS AirTime, count(DISTINCT ArrDelay) AS ArrDelay,
  count(DISTINCT DepDelay) AS DepDelay, count(DISTINCT Origin) AS Origin, count(DISTINCT Dest) AS Dest,
  count(DISTINCT Distance) AS Distance, count(DISTINCT TaxiIn) AS TaxiIn, count(DISTINCT TaxiOut) AS TaxiOut,
  count(DISTINCT Cancelled) AS Cancelled, count(DISTINCT CancellationCode) AS CancellationCode, count(DISTINCT Diverted) AS Diverted,
  count(DISTINCT CarrierDelay) AS CarrierDelay, count(DISTINCT WeatherDelay) AS WeatherDelay, count(DISTINCT NASDelay) AS NASDelay,
  count(DISTINCT SecurityDelay) AS SecurityDelay, count(DISTINCT LateAircraftDelay) AS LateAircraftDelay FROM flight_rows)
ON COLUMNS(*) INTO NAME column_name VALUE n_distinct
