-- Rule rows switched on.
SELECT line_no, replace(protector, '-', '_') AS protector, name, mode FROM protector_rules WHERE enabled = 'True'
