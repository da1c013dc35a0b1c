-- Events before, inside and after the report period of the first meta row.
WITH first_meta AS (SELECT * FROM webapp_meta ORDER BY line_no LIMIT 1),
p AS (SELECT epoch_us(strptime(start_date, '%Y-%m-%d %H:%M:%S%z')) AS s,
             epoch_us(strptime(end_date, '%Y-%m-%d %H:%M:%S%z')) AS e FROM first_meta),
ev AS (SELECT epoch_us(try_strptime(CASE WHEN regexp_matches(ts, '(Z|[+-][0-9]{2}:?[0-9]{2})$') THEN regexp_replace(ts, 'Z$', '+00:00') ELSE ts || '+00:00' END, ['%Y-%m-%dT%H:%M:%S%z', '%Y-%m-%dT%H:%M:%S.%f%z', '%Y%m%dT%H%M%S%z', '%Y%m%dT%H%M%S.%f%z'])) AS t FROM waf_events)
SELECT count(*) FILTER (WHERE t < s) AS before_start,
       count(*) FILTER (WHERE t >= s AND t <= e) AS in_period,
       count(*) FILTER (WHERE t > e) AS after_end
FROM ev, p
