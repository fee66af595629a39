-- One row per flight with its latest reported state.
WITH m AS (SELECT DISTINCT ON (report_id) * FROM delay_reports),
r AS (SELECT *, row_number() OVER (PARTITION BY flight_id ORDER BY event_time DESC, received_at DESC, report_id DESC) AS rn,
             count(*) OVER (PARTITION BY flight_id) AS n_messages FROM m)
SELECT flight_id, report_id, upper(trim(status)) AS status, event_time, received_at, dep_delay, arr_delay,
       carrier, flight_num, origin, dest, flight_date, sched_dep, n_messages
FROM r WHERE rn = 1
