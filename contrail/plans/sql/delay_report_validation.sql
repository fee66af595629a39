-- (report_id, reason) for every feed rule a message breaks.
WITH m AS (SELECT DISTINCT ON (report_id) *, upper(trim(status)) AS s FROM delay_reports)
SELECT report_id, 'untidy_status' AS reason FROM m WHERE status <> s
UNION ALL SELECT report_id, 'unknown_status' FROM m WHERE s NOT IN ('SCHEDULED', 'DEPARTED', 'ARRIVED', 'CANCELLED', 'DIVERTED')
UNION ALL SELECT report_id, 'received_before_event' FROM m WHERE received_at < event_time
UNION ALL SELECT report_id, 'missing_dep_delay' FROM m WHERE s IN ('DEPARTED', 'ARRIVED', 'DIVERTED') AND dep_delay IS NULL
UNION ALL SELECT report_id, 'missing_arr_delay' FROM m WHERE s = 'ARRIVED' AND arr_delay IS NULL
