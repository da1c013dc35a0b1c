-- Events in the minute from each event on, its end excluded.
WITH e AS (SELECT client_ip AS ip, epoch_us(try_strptime(CASE WHEN regexp_matches(ts, '(Z|[+-][0-9]{2}:?[0-9]{2})$') THEN regexp_replace(ts, 'Z$', '+00:00') ELSE ts || '+00:00' END, ['%Y-%m-%dT%H:%M:%S%z', '%Y-%m-%dT%H:%M:%S.%f%z', '%Y%m%dT%H%M%S%z', '%Y%m%dT%H%M%S.%f%z'])) AS t FROM waf_events),
     n AS (SELECT ip, t, count(*) OVER (PARTITION BY ip ORDER BY t RANGE BETWEEN CURRENT ROW AND 59999999 FOLLOWING) AS n FROM e)
SELECT ip, max(n) AS peak_events, make_timestamptz(arg_max(t, (n, -t))) AS peak_start FROM n GROUP BY ip
