-- Events from every client address.
SELECT client_ip AS ip, count(*) AS num_of_events FROM waf_events GROUP BY client_ip
