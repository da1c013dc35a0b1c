-- Per-module report entries.
WITH status AS (SELECT replace(nickname, '-', '_') AS nickname, arg_max(enabled = 'True', line_no) AS enabled
                FROM protectors GROUP BY replace(nickname, '-', '_')),
counts AS (SELECT replace(protector, '-', '_') AS nickname, count(*) AS n
           FROM protector_rules WHERE enabled = 'True' GROUP BY 1)
SELECT nickname || '_enabled' AS context_key, nickname, 'enabled' AS kind, CAST(NULL AS BIGINT) AS num_rules FROM status
UNION ALL
SELECT s.nickname || '_rules', s.nickname, 'rules', coalesce(c.n, 0)
FROM status s LEFT JOIN counts c ON c.nickname = s.nickname WHERE s.enabled
