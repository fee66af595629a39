-- Nulls, new values and distance between the latest year's cleaned flights and the earlier ones, per column.
WITH w AS (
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
), cells AS (
    SELECT Year = (SELECT max(Year) FROM w) AS latest,
           unnest(['DepTime', 'CRSDepTime', 'CRSArrTime', 'CRSElapsedTime', 'ArrDelay', 'DepDelay', 'Distance', 'TaxiOut', 'Month', 'DayofMonth', 'DayOfWeek', 'UniqueCarrier', 'Origin', 'Dest', 'DayOfYear']) AS column_name,
           unnest([DepTime, CRSDepTime, CRSArrTime, CRSElapsedTime, ArrDelay, DepDelay, Distance, TaxiOut, NULL, NULL, NULL, NULL, NULL, NULL, NULL]) AS number,
           unnest([NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, CAST(Month AS VARCHAR), CAST(DayofMonth AS VARCHAR), CAST(DayOfWeek AS VARCHAR), CAST(UniqueCarrier AS VARCHAR), CAST(Origin AS VARCHAR), CAST(Dest AS VARCHAR), CAST(DayOfYear AS VARCHAR)]) AS text
    FROM w
), sizes AS (
    SELECT column_name, count(*) FILTER (NOT latest) AS rows_before, count(*) FILTER (latest) AS rows_latest,
           count(coalesce(text, CAST(number AS VARCHAR))) FILTER (NOT latest) AS n_before,
           count(coalesce(text, CAST(number AS VARCHAR))) FILTER (latest) AS n_latest
    FROM cells GROUP BY column_name
), vals AS (
    SELECT column_name, number, text, count(*) FILTER (NOT latest) AS before, count(*) FILTER (latest) AS latest
    FROM cells WHERE number IS NOT NULL OR text IS NOT NULL GROUP BY column_name, number, text
), steps AS (
    SELECT x.column_name, x.number, abs(sum(y.before) / any_value(nullif(n_before, 0)) - sum(y.latest) / any_value(nullif(n_latest, 0))) AS gap
    FROM vals x JOIN vals y ON x.column_name = y.column_name AND y.number <= x.number JOIN sizes s ON s.column_name = x.column_name
    GROUP BY x.column_name, x.number
), distances AS (
    SELECT column_name, max(gap) AS distance FROM steps GROUP BY column_name
    UNION ALL
    SELECT column_name, sum(abs(before / nullif(n_before, 0) - latest / nullif(n_latest, 0))) / 2
    FROM vals JOIN sizes USING (column_name) WHERE text IS NOT NULL GROUP BY column_name
)
SELECT column_name, (rows_before - n_before) / rows_before AS null_share_before, (rows_latest - n_latest) / rows_latest AS null_share_latest,
       CAST(coalesce((SELECT sum(latest) FROM vals v WHERE v.column_name = s.column_name AND before = 0), 0) AS BIGINT) AS unseen_rows, distance
FROM sizes s LEFT JOIN distances USING (column_name) WHERE rows_before > 0
