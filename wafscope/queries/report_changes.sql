-- Both exports in long form; the four levels are always listed.
WITH sides AS (SELECT 1 AS now, 0 AS past, severity, attack_type, client_ip, country, browser FROM waf_events
               UNION ALL
               SELECT 0, 1, severity, attack_type, client_ip, country, browser FROM waf_events_past
               WHERE export_date = (SELECT max(export_date) FROM waf_events_past)),
     items AS (SELECT 'severity' AS section, severity AS item, now, past FROM sides WHERE severity IN ('info', 'low', 'medium', 'high')
               UNION ALL SELECT 'severity', unnest(['info', 'low', 'medium', 'high']), 0, 0
               UNION ALL SELECT 'attack_type', attack_type, now, past FROM sides
               UNION ALL SELECT 'client_ip', client_ip, now, past FROM sides
               UNION ALL SELECT 'country', country, now, past FROM sides WHERE country <> ''
               UNION ALL SELECT 'browser', browser, now, past FROM sides WHERE browser <> '')
SELECT section, item, sum(past)::BIGINT AS previous_events, sum(now)::BIGINT AS current_events,
       (sum(now) - sum(past))::BIGINT AS change
FROM items GROUP BY section, item
