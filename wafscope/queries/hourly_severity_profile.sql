-- Events per hour of day in Europe/Moscow and severity level, zero-filled.
WITH hours AS (SELECT CAST(h AS INTEGER) AS hour FROM range(0, 24) AS r(h)),
levels AS (SELECT * FROM (VALUES ('info'), ('low'), ('medium'), ('high')) AS l(severity)),
counted AS (SELECT CAST(hour(timezone('Europe/Moscow', make_timestamp(epoch_us(try_strptime(CASE WHEN regexp_matches(ts, '(Z|[+-][0-9]{2}:?[0-9]{2})$') THEN regexp_replace(ts, 'Z$', '+00:00') ELSE ts || '+00:00' END, ['%Y-%m-%dT%H:%M:%S%z', '%Y-%m-%dT%H:%M:%S.%f%z', '%Y%m%dT%H%M%S%z', '%Y%m%dT%H%M%S.%f%z'])))::TIMESTAMPTZ)) AS INTEGER) AS hour,
                   severity, count(*) AS c
            FROM waf_events WHERE severity IN ('info', 'low', 'medium', 'high') GROUP BY 1, 2)
SELECT h.hour, l.severity, CAST(coalesce(c.c, 0) AS BIGINT) AS num_of_events
FROM hours h CROSS JOIN levels l LEFT JOIN counted c ON c.hour = h.hour AND c.severity = l.severity
