-- Rows written per report table.
WITH n AS (SELECT greatest(4 * CAST(trim(range) AS INTEGER), 24) AS bins FROM webapp_meta ORDER BY line_no LIMIT 1),
types AS (SELECT count(DISTINCT attack_type) AS t FROM waf_events)
SELECT 'header' AS table_name, CAST(1 AS BIGINT) AS num_rows
UNION ALL SELECT 'severity_counts', 1
UNION ALL SELECT 'attack_dynamics', 4 * bins FROM n
UNION ALL SELECT 'attacks_by_type', least(t, 10) + CASE WHEN t > 10 THEN 1 ELSE 0 END FROM types
UNION ALL SELECT 'top_ips', least(count(DISTINCT client_ip), 10) FROM waf_events
UNION ALL SELECT 'top_countries', least(count(DISTINCT country) FILTER (WHERE country <> ''), 10) FROM waf_events
UNION ALL SELECT 'top_browsers', least(count(DISTINCT browser) FILTER (WHERE browser <> ''), 10) FROM waf_events
UNION ALL SELECT 'protector_rules', count(DISTINCT replace(nickname, '-', '_')) FROM protectors
UNION ALL SELECT 'user_agent_stats', count(*) FROM (SELECT DISTINCT attack_type, coalesce(user_agent, '') FROM waf_events)
