-- Enabled rules of enabled modules with mode labels.
WITH status AS (SELECT replace(nickname, '-', '_') AS nickname, arg_max(enabled = 'True', line_no) AS enabled
                FROM protectors GROUP BY replace(nickname, '-', '_'))
SELECT r.line_no, replace(r.protector, '-', '_') AS nickname, r.name, r.mode,
       CASE mode WHEN 'block_request' THEN 'Блокировка запроса' WHEN 'block_ip' THEN 'Блокировка IP-адреса' WHEN 'block_session' THEN 'Блокировка сессии' WHEN 'sanitize' THEN 'Санитизация' WHEN 'monitoring' THEN 'Мониторинг' WHEN 'count' THEN 'Отправка в коррелятор' WHEN 'unknown' THEN 'Неизвестный режим' WHEN 'n/a' THEN 'Игнорируется (нет действий)' ELSE mode END AS mode_label
FROM protector_rules r JOIN status s ON replace(r.protector, '-', '_') = s.nickname
WHERE r.enabled = 'True' AND s.enabled
