-- Ten leading values of client_ip with their share of the ten.
WITH c AS (SELECT client_ip AS ip, count(*) AS num_of_events FROM waf_events  GROUP BY client_ip),
top AS (SELECT * FROM c ORDER BY num_of_events DESC, ip LIMIT 10)
SELECT CAST(row_number() OVER (ORDER BY num_of_events DESC, ip) AS INTEGER) AS rank, ip, num_of_events,
       num_of_events / sum(num_of_events) OVER () AS share
FROM top
