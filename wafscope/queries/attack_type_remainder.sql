-- Rows of the ten leading attack types and of the rest.
WITH ranked AS (SELECT count(*) AS c, row_number() OVER (ORDER BY count(*) DESC, attack_type) AS r
                FROM waf_events GROUP BY attack_type)
SELECT count(*) AS num_types,
       CAST(coalesce(sum(c) FILTER (WHERE r <= 10), 0) AS BIGINT) AS top_events,
       CAST(coalesce(sum(c) FILTER (WHERE r > 10), 0) AS BIGINT) AS remainder,
       count(*) > 10 AS has_others
FROM ranked
