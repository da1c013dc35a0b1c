-- Wall-clock time of every event in Europe/Moscow.
SELECT line_no, timezone('Europe/Moscow', make_timestamp(epoch_us(try_strptime(CASE WHEN regexp_matches(ts, '(Z|[+-][0-9]{2}:?[0-9]{2})$') THEN regexp_replace(ts, 'Z$', '+00:00') ELSE ts || '+00:00' END, ['%Y-%m-%dT%H:%M:%S%z', '%Y-%m-%dT%H:%M:%S.%f%z', '%Y%m%dT%H%M%S%z', '%Y%m%dT%H%M%S.%f%z'])))::TIMESTAMPTZ) AS local_ts
FROM waf_events
