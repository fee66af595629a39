-- Late feed messages per flight date.
WITH m AS (SELECT DISTINCT ON (report_id) *, (epoch_us(received_at) - epoch_us(event_time)) / 1000000.0 AS lag FROM delay_reports)
SELECT flight_date, count(*) AS n_reports, CAST(count(*) FILTER (WHERE lag > 7200) AS BIGINT) AS n_late,
       max(lag) / 60.0 AS max_lag_minutes
FROM m GROUP BY flight_date
