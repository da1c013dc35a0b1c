-- Every event typed: instant parsed, null text read as ''.
SELECT line_no, make_timestamp(epoch_us(try_strptime(CASE WHEN regexp_matches(ts, '(Z|[+-][0-9]{2}:?[0-9]{2})$') THEN regexp_replace(ts, 'Z$', '+00:00') ELSE ts || '+00:00' END, ['%Y-%m-%dT%H:%M:%S%z', '%Y-%m-%dT%H:%M:%S.%f%z', '%Y%m%dT%H%M%S%z', '%Y%m%dT%H%M%S.%f%z'])))::TIMESTAMPTZ AS ts,
       coalesce(attack_type, '') AS attack_type, coalesce(severity, '') AS severity,
       coalesce(client_ip, '') AS client_ip, coalesce(country, '') AS country,
       coalesce(browser, '') AS browser, coalesce(user_agent, '') AS user_agent
FROM waf_events
