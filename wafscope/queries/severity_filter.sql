-- Events of severity 'high', exact match.
SELECT line_no, attack_type, client_ip FROM waf_events WHERE severity = 'high'
