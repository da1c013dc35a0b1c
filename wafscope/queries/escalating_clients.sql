-- A 'high' event escalates after an 'info' event of the same client at most an hour before it.
WITH e AS (SELECT client_ip AS ip, line_no, attack_type, severity,
                  try_strptime(CASE WHEN regexp_matches(ts, '(Z|[+-][0-9]{2}:?[0-9]{2})$') THEN regexp_replace(ts, 'Z$', '+00:00') ELSE ts || '+00:00' END, ['%Y-%m-%dT%H:%M:%S%z', '%Y-%m-%dT%H:%M:%S.%f%z', '%Y%m%dT%H%M%S%z', '%Y%m%dT%H%M%S.%f%z']) AS t
           FROM waf_events),
     pairs AS (SELECT a.ip, p.t AS probe_ts, a.t AS attack_ts, a.attack_type, a.line_no
               FROM e a JOIN e p ON a.ip = p.ip AND p.t < a.t AND p.t >= a.t - INTERVAL 60 MINUTE
               WHERE a.severity = 'high' AND p.severity = 'info')
SELECT ip, probe_ts, attack_ts, attack_type FROM pairs
QUALIFY row_number() OVER (PARTITION BY ip ORDER BY attack_ts, probe_ts DESC, line_no) = 1
