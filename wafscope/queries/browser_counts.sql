-- Events from every non-blank browser.
SELECT browser AS ua, count(*) AS num_of_events FROM waf_events
WHERE browser IS NOT NULL AND browser <> '' GROUP BY browser
