-- The pair whose first row comes last decides a type's severity.
WITH pairs AS (SELECT attack_type, severity, min(line_no) AS first_line_no
               FROM waf_events GROUP BY attack_type, severity)
SELECT attack_type, arg_max(severity, first_line_no) AS severity,
       upper(arg_max(severity, first_line_no)) AS severity_label
FROM pairs GROUP BY attack_type
