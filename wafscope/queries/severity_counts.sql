-- Events at each of the four severity levels, exact match.
SELECT count(*) FILTER (WHERE severity = 'high') AS num_of_high_attacks,
       count(*) FILTER (WHERE severity = 'medium') AS num_of_medium_attacks,
       count(*) FILTER (WHERE severity = 'low') AS num_of_low_attacks,
       count(*) FILTER (WHERE severity = 'info') AS num_of_info_attacks
FROM waf_events
