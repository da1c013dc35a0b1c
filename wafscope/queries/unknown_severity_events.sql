-- Severity texts outside the four levels.
SELECT severity, count(*) AS num_of_events FROM waf_events
WHERE severity NOT IN ('info', 'low', 'medium', 'high') GROUP BY severity
