-- Events with a non-blank country.
SELECT line_no, country FROM waf_events WHERE country IS NOT NULL AND country <> ''
