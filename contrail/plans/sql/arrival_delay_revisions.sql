-- Flights whose reported arrival delay was revised.
WITH m AS (SELECT DISTINCT ON (report_id) * FROM delay_reports),
a AS (SELECT *,
             row_number() OVER (PARTITION BY flight_id ORDER BY event_time, received_at, report_id) AS up,
             row_number() OVER (PARTITION BY flight_id ORDER BY event_time DESC, received_at DESC, report_id DESC) AS down,
             count(*) OVER (PARTITION BY flight_id) AS n_arrived
      FROM m WHERE upper(trim(status)) = 'ARRIVED')
SELECT f.flight_id, f.n_arrived, f.arr_delay AS first_arr_delay, l.arr_delay AS final_arr_delay,
       f.arr_delay IS DISTINCT FROM l.arr_delay AS changed
FROM a f JOIN a l ON f.flight_id = l.flight_id AND l.down = 1
WHERE f.up = 1 AND f.n_arrived >= 2
