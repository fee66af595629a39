-- Distinct raw records with their number of copies.
SELECT *, count(*) AS copies FROM flight_rows GROUP BY ALL
