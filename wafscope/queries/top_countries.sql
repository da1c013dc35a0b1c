-- Ten leading values of country with their share of the ten.
WITH c AS (SELECT country AS cn, count(*) AS num_of_events FROM waf_events WHERE country IS NOT NULL AND country <> '' GROUP BY country),
top AS (SELECT * FROM c ORDER BY num_of_events DESC, cn LIMIT 10)
SELECT CAST(row_number() OVER (ORDER BY num_of_events DESC, cn) AS INTEGER) AS rank, cn, num_of_events,
       num_of_events / sum(num_of_events) OVER () AS share
FROM top
