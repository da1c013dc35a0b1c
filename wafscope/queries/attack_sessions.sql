-- A session starts where an address has been silent for more than 30 minutes.
WITH e AS (SELECT client_ip AS ip, line_no, attack_type, list_position(['info', 'low', 'medium', 'high'], severity) AS level,
                  try_strptime(CASE WHEN regexp_matches(ts, '(Z|[+-][0-9]{2}:?[0-9]{2})$') THEN regexp_replace(ts, 'Z$', '+00:00') ELSE ts || '+00:00' END, ['%Y-%m-%dT%H:%M:%S%z', '%Y-%m-%dT%H:%M:%S.%f%z', '%Y%m%dT%H%M%S%z', '%Y%m%dT%H%M%S.%f%z']) AS t
           FROM waf_events),
     marked AS (SELECT *, coalesce(t - lag(t) OVER w > INTERVAL 30 MINUTE, true) AS starts
                FROM e WINDOW w AS (PARTITION BY ip ORDER BY t, line_no)),
     numbered AS (SELECT *, sum(starts::INT) OVER (PARTITION BY ip ORDER BY t, line_no) AS session FROM marked),
     types AS (SELECT ip, session, attack_type, min((t, line_no)) AS first FROM numbered GROUP BY ALL),
     listed AS (SELECT ip, session, list(attack_type ORDER BY first) AS attack_types FROM types GROUP BY ALL)
SELECT ip, min(t) AS session_start, max(t) AS session_end, count(*) AS num_of_events, any_value(attack_types) AS attack_types,
       ['info', 'low', 'medium', 'high'][max(nullif(level, 0))] AS severity
FROM numbered JOIN listed USING (ip, session) GROUP BY ip, session
