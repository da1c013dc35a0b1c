-- Groups of events equal in every field but line_no; null equals null.
SELECT min(line_no) AS first_line_no, count(*) AS num_rows FROM waf_events
GROUP BY ts, attack_type, severity, client_ip, country, browser, user_agent
HAVING count(*) >= 2
