-- Ten leading attack types with severity labels, plus Others.
WITH pairs AS (SELECT attack_type, severity, min(line_no) AS f, count(*) AS c
               FROM waf_events GROUP BY attack_type, severity),
types AS (SELECT attack_type, sum(c) AS c, upper(arg_max(severity, f)) AS severity
          FROM pairs GROUP BY attack_type),
ranked AS (SELECT *, row_number() OVER (ORDER BY c DESC, attack_type) AS r FROM types)
SELECT CAST(r AS INTEGER) AS rank, attack_type, CAST(c AS BIGINT) AS num_of_events, severity, false AS is_others
FROM ranked WHERE r <= 10
UNION ALL
SELECT 11, 'Others', CAST(sum(c) AS BIGINT), 'INFO', true FROM ranked WHERE r > 10 HAVING count(*) > 0
