-- Ten full user agents with most events (blank left out), with their share of the ten.
WITH c AS (SELECT user_agent, count(*) AS num_of_events FROM waf_events
           WHERE user_agent IS NOT NULL AND user_agent <> '' GROUP BY user_agent),
top AS (SELECT * FROM c ORDER BY num_of_events DESC, user_agent LIMIT 10)
SELECT CAST(row_number() OVER (ORDER BY num_of_events DESC, user_agent) AS INTEGER) AS rank, user_agent,
       num_of_events, num_of_events / sum(num_of_events) OVER () AS share
FROM top
