-- Codes used by flights but missing from the airport table.
WITH e AS (SELECT upper(trim(Origin)) AS code, 1 AS o, 0 AS d FROM flight_rows
           UNION ALL SELECT upper(trim(Dest)), 0, 1 FROM flight_rows)
SELECT code, CAST(sum(o) AS BIGINT) AS n_origin, CAST(sum(d) AS BIGINT) AS n_dest
FROM e WHERE code NOT IN (SELECT iata FROM airports) GROUP BY code
