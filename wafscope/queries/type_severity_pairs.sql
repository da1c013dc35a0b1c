-- Distinct (attack type, severity) pairs with first position and size.
SELECT attack_type, severity, min(line_no) AS first_line_no, count(*) AS num_rows
FROM waf_events GROUP BY attack_type, severity
