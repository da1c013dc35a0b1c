-- Missing client fields.
SELECT count(*) AS num_rows,
       count(*) FILTER (WHERE client_ip = '') AS blank_ip,
       count(*) FILTER (WHERE country IS NULL OR country = '') AS blank_country,
       count(*) FILTER (WHERE browser IS NULL OR browser = '') AS blank_browser,
       count(*) FILTER (WHERE user_agent IS NULL OR user_agent = '') AS blank_user_agent,
       count(*) FILTER (WHERE user_agent IS NULL) AS short_rows
FROM waf_events
