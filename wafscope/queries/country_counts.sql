-- Events from every non-blank country.
SELECT country AS cn, count(*) AS num_of_events FROM waf_events
WHERE country IS NOT NULL AND country <> '' GROUP BY country
