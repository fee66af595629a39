-- Hourly departure-delay averages per origin, messages received within two hours after the window.
WITH m AS (SELECT DISTINCT ON (report_id) * FROM delay_reports WHERE upper(trim(status)) = 'DEPARTED'),
w AS (SELECT *, time_bucket(INTERVAL 1 HOUR, event_time::TIMESTAMP) AS window_start FROM m)
SELECT origin, window_start::TIMESTAMPTZ AS window_start, count(*) AS n_reports, count(dep_delay) AS n_delay,
       avg(dep_delay) AS mean_dep_delay
FROM w WHERE received_at::TIMESTAMP <= window_start + INTERVAL 3 HOUR
GROUP BY 1, 2
