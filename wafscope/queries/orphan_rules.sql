-- Rules whose module has no protector row.
SELECT line_no, protector, name, enabled = 'True' AS enabled FROM protector_rules
WHERE replace(protector, '-', '_') NOT IN (SELECT replace(nickname, '-', '_') FROM protectors)
