-- Timeline bins from the first meta row's period length.
SELECT CAST(trim(range) AS INTEGER) AS range_days,
       greatest(4 * CAST(trim(range) AS INTEGER), 24) AS num_bins
FROM webapp_meta ORDER BY line_no LIMIT 1
