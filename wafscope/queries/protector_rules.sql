-- Modules with flags and their active rules in line order (null when off).
WITH status AS (SELECT replace(nickname, '-', '_') AS nickname, arg_max(enabled = 'True', line_no) AS enabled
                FROM protectors GROUP BY replace(nickname, '-', '_')),
lists AS (SELECT replace(protector, '-', '_') AS nickname,
                 list({'line_no': line_no, 'name': name, 'mode': mode, 'mode_label': CASE mode WHEN 'block_request' THEN 'Блокировка запроса' WHEN 'block_ip' THEN 'Блокировка IP-адреса' WHEN 'block_session' THEN 'Блокировка сессии' WHEN 'sanitize' THEN 'Санитизация' WHEN 'monitoring' THEN 'Мониторинг' WHEN 'count' THEN 'Отправка в коррелятор' WHEN 'unknown' THEN 'Неизвестный режим' WHEN 'n/a' THEN 'Игнорируется (нет действий)' ELSE mode END} ORDER BY line_no) AS rules
          FROM protector_rules WHERE enabled = 'True' GROUP BY 1)
SELECT s.nickname, s.enabled,
       CASE WHEN s.enabled THEN coalesce(l.rules, []) END AS rules
FROM status s LEFT JOIN lists l ON l.nickname = s.nickname
