-- Events of every attack type.
SELECT attack_type, count(*) AS num_of_events FROM waf_events GROUP BY attack_type
