-- Per level, the ten client addresses with most events, with shares.
WITH c AS (SELECT severity, client_ip AS ip, count(*) AS num_of_events FROM waf_events
           WHERE severity IN ('info', 'low', 'medium', 'high') GROUP BY severity, client_ip),
r AS (SELECT *, row_number() OVER (PARTITION BY severity ORDER BY num_of_events DESC, ip) AS rank FROM c)
SELECT severity, CAST(rank AS INTEGER) AS rank, ip, num_of_events,
       num_of_events / sum(num_of_events) OVER (PARTITION BY severity) AS share
FROM r WHERE rank <= 10
