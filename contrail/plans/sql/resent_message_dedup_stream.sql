-- One row per distinct report_id, columns unchanged.
SELECT DISTINCT ON (report_id) * FROM delay_reports
