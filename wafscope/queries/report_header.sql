-- Application name and period as dd.MM.yyyy in the period's own offset.
SELECT webapp, strftime(CAST(substr(start_date, 1, 10) AS DATE), '%d.%m.%Y') AS start_date,
       strftime(CAST(substr(end_date, 1, 10) AS DATE), '%d.%m.%Y') AS end_date
FROM webapp_meta ORDER BY line_no LIMIT 1
