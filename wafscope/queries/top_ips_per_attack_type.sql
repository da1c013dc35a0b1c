-- Per attack type, the ten client addresses that sent it most.
WITH c AS (SELECT attack_type, client_ip AS ip, count(*) AS num_of_events FROM waf_events
           GROUP BY attack_type, client_ip),
r AS (SELECT *, row_number() OVER (PARTITION BY attack_type ORDER BY num_of_events DESC, ip) AS rank FROM c)
SELECT attack_type, CAST(rank AS INTEGER) AS rank, ip, num_of_events FROM r WHERE rank <= 10
