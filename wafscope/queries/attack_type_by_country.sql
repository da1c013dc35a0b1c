-- Events per attack type and non-blank country.
SELECT attack_type, country AS cn, count(*) AS num_of_events FROM waf_events
WHERE country IS NOT NULL AND country <> '' GROUP BY attack_type, country
