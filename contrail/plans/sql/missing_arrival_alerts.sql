-- Flights that departed and were not reported as landed or diverted within 24 hours.
WITH m AS (
    SELECT DISTINCT * REPLACE (upper(trim(status)) AS status) FROM delay_reports
), left_at AS (
    SELECT flight_id, carrier, flight_num, origin, dest, event_time AS departed_at FROM m WHERE status = 'DEPARTED'
    QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY event_time, report_id) = 1
), ended AS (
    SELECT flight_id, min(received_at) AS resolved_at FROM m WHERE status IN ('ARRIVED', 'DIVERTED') GROUP BY flight_id
)
SELECT flight_id, carrier, flight_num, origin, dest, departed_at, resolved_at
FROM left_at LEFT JOIN ended USING (flight_id)
WHERE (resolved_at IS NULL OR resolved_at > departed_at + INTERVAL 24 HOUR)
  AND departed_at + INTERVAL 24 HOUR <= (SELECT max(received_at) FROM delay_reports)
