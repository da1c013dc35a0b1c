-- The meta row with the smallest line_no.
SELECT line_no, webapp_id, end_date, range, policy, webapp, start_date
FROM webapp_meta ORDER BY line_no LIMIT 1
