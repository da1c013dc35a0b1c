-- Events with a non-blank browser.
SELECT line_no, browser FROM waf_events WHERE browser IS NOT NULL AND browser <> ''
