-- Protector rows switched on.
SELECT line_no, replace(nickname, '-', '_') AS nickname, name FROM protectors WHERE enabled = 'True'
