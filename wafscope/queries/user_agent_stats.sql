-- Events per attack type and full user agent, null agent as ''.
SELECT attack_type AS EVENT_ID, coalesce(user_agent, '') AS CLIENT_USERAGENT, count(*) AS count
FROM waf_events GROUP BY attack_type, coalesce(user_agent, '')
