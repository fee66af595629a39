-- Tail numbers the aircraft registry does not list.
SELECT TailNum, count(*) AS n_rows FROM flight_rows
WHERE TailNum IS NULL OR TailNum NOT IN (SELECT tailnum FROM planes)
GROUP BY TailNum
