-- Day of year of every calendar triple in the records.
SELECT Year, Month, DayofMonth,
       CAST(dayofyear(try_cast(CAST(Year AS VARCHAR) || '-' || CAST(Month AS VARCHAR) || '-' || CAST(DayofMonth AS VARCHAR) AS DATE)) AS INTEGER) AS DayOfYear,
       count(*) AS n_rows
FROM flight_rows GROUP BY 1, 2, 3
