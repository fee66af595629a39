-- Airport pairs without a direct route that an airport links with one stop, per month.
WITH r AS (
    SELECT DISTINCT Year, Month, upper(trim(Origin)) AS a, upper(trim(Dest)) AS b
    FROM flight_rows WHERE Cancelled = 0 AND Diverted = 0 AND upper(trim(Origin)) <> upper(trim(Dest))
), linked AS (
    SELECT i.Year, i.Month, i.b AS x, count(*) OVER (PARTITION BY i.Year, i.Month, i.a, o.b) AS n_ways
    FROM r i JOIN r o ON i.Year = o.Year AND i.Month = o.Month AND i.b = o.a AND i.a <> o.b
    WHERE NOT EXISTS (SELECT 1 FROM r d WHERE d.Year = i.Year AND d.Month = i.Month AND d.a = i.a AND d.b = o.b)
), ways AS (
    SELECT Year, Month, x, count(*) AS linked_pairs, count(*) FILTER (WHERE n_ways = 1) AS sole_pairs FROM linked GROUP BY ALL
), leaving AS (
    SELECT Year, Month, a AS x, count(*) AS destinations FROM r GROUP BY ALL
), places AS (
    SELECT Year, Month, a AS x FROM r UNION SELECT Year, Month, b FROM r
)
SELECT Year, Month, x AS airport, coalesce(destinations, 0) AS destinations,
       coalesce(linked_pairs, 0) AS linked_pairs, coalesce(sole_pairs, 0) AS sole_pairs
FROM places LEFT JOIN leaving USING (Year, Month, x) LEFT JOIN ways USING (Year, Month, x)
