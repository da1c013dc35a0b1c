-- Events per non-blank country and known severity level.
SELECT country AS cn, severity, count(*) AS num_of_events FROM waf_events
WHERE country IS NOT NULL AND country <> '' AND severity IN ('info', 'low', 'medium', 'high')
GROUP BY country, severity
