-- All attack types ranked by events, then type.
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, attack_type) AS INTEGER) AS rank,
       attack_type, count(*) AS num_of_events
FROM waf_events GROUP BY attack_type
