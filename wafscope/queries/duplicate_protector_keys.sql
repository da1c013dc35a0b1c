-- Modules listed more than once.
SELECT replace(nickname, '-', '_') AS nickname, count(*) AS num_rows, min(line_no) AS first_line_no,
       max(line_no) AS last_line_no, arg_max(enabled = 'True', line_no) AS enabled
FROM protectors GROUP BY 1 HAVING count(*) >= 2
