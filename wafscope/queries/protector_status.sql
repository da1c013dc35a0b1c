-- Flag of every module: its last row, exactly 'True'.
WITH status AS (SELECT replace(nickname, '-', '_') AS nickname, arg_max(enabled = 'True', line_no) AS enabled
                FROM protectors GROUP BY replace(nickname, '-', '_'))
SELECT nickname, enabled FROM status
