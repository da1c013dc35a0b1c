-- How each flag text is read.
SELECT enabled AS flag_text, enabled = 'True' AS enabled, count(*) AS num_rows
FROM (SELECT enabled FROM protectors UNION ALL SELECT enabled FROM protector_rules)
GROUP BY enabled
