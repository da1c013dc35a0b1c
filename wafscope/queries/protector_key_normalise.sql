-- Raw and normalised module keys of both exports.
SELECT 'protectors' AS source, line_no, nickname AS raw_key, replace(nickname, '-', '_') AS norm_key FROM protectors
UNION ALL
SELECT 'protector_rules', line_no, protector, replace(protector, '-', '_') FROM protector_rules
