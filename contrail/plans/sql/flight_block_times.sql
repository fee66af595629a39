-- Gate-to-gate minutes from the first departure and arrival messages.
WITH g AS (SELECT flight_id, max(origin) AS origin, max(dest) AS dest,
                  min(event_time) FILTER (WHERE upper(trim(status)) = 'DEPARTED') AS departed_at,
                  min(event_time) FILTER (WHERE upper(trim(status)) = 'ARRIVED') AS arrived_at
           FROM delay_reports GROUP BY flight_id)
SELECT *, (epoch_us(arrived_at) - epoch_us(departed_at)) / 60000000.0 AS block_minutes
FROM g WHERE departed_at IS NOT NULL AND arrived_at IS NOT NULL
