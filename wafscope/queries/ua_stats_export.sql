-- User-agent export rows in file order: type, then agent, by code point.
SELECT row_number() OVER (ORDER BY attack_type, coalesce(user_agent, '')) AS seq,
       attack_type AS EVENT_ID, coalesce(user_agent, '') AS CLIENT_USERAGENT, count(*) AS count
FROM waf_events GROUP BY attack_type, coalesce(user_agent, '')
