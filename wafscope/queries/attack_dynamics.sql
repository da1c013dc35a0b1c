-- Events per bin and severity level, zero-filled.
WITH first_meta AS (SELECT CAST(trim(range) AS INTEGER) AS range_days FROM webapp_meta ORDER BY line_no LIMIT 1),
params AS (SELECT greatest(4 * range_days, 24) AS n FROM first_meta),
ev AS (SELECT *, epoch_us(try_strptime(CASE WHEN regexp_matches(ts, '(Z|[+-][0-9]{2}:?[0-9]{2})$') THEN regexp_replace(ts, 'Z$', '+00:00') ELSE ts || '+00:00' END, ['%Y-%m-%dT%H:%M:%S%z', '%Y-%m-%dT%H:%M:%S.%f%z', '%Y%m%dT%H%M%S%z', '%Y%m%dT%H%M%S.%f%z'])) AS t FROM waf_events),
ext AS (SELECT min(t) AS t_min, max(t) AS t_max FROM ev),
bounds AS (SELECT CASE WHEN t_min = t_max THEN t_min - 500000 ELSE t_min END AS lo,
                  CASE WHEN t_min = t_max THEN t_max + 500000 ELSE t_max END AS hi, n
           FROM ext, params WHERE t_min IS NOT NULL),
bins AS (SELECT CAST(b AS INTEGER) AS bin,
                lo + CAST((CAST(b AS HUGEINT) * (hi - lo)) // n AS BIGINT) AS s_us,
                lo + CAST((CAST(b + 1 AS HUGEINT) * (hi - lo)) // n AS BIGINT) AS e_us
         FROM bounds, range(0, n) AS r(b)),
binned AS (SELECT ev.*, CAST(least((CAST(t - lo AS HUGEINT) * n) // (hi - lo), n - 1) AS INTEGER) AS bin
           FROM ev, bounds),
levels AS (SELECT * FROM (VALUES ('info'), ('low'), ('medium'), ('high')) AS l(severity)),
counted AS (SELECT bin, severity, count(*) AS c FROM binned
            WHERE severity IN ('info', 'low', 'medium', 'high') GROUP BY bin, severity)
SELECT b.bin, make_timestamp(b.s_us)::TIMESTAMPTZ AS bin_start, make_timestamp(b.e_us)::TIMESTAMPTZ AS bin_end,
       l.severity, CAST(coalesce(c.c, 0) AS BIGINT) AS num_of_events
FROM bins b CROSS JOIN levels l LEFT JOIN counted c ON c.bin = b.bin AND c.severity = l.severity
