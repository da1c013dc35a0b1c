-- Ten leading values of browser with their share of the ten.
WITH c AS (SELECT browser AS ua, count(*) AS num_of_events FROM waf_events WHERE browser IS NOT NULL AND browser <> '' GROUP BY browser),
top AS (SELECT * FROM c ORDER BY num_of_events DESC, ua LIMIT 10)
SELECT CAST(row_number() OVER (ORDER BY num_of_events DESC, ua) AS INTEGER) AS rank, ua, num_of_events,
       num_of_events / sum(num_of_events) OVER () AS share
FROM top
