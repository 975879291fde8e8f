-- The typed fundamentals rows of `candidates` that pass the screens.
FROM candidates
WHERE ts_code[1] IN ('6', '3', '0') AND ts_code[:2] <> '68' AND area IS NOT NULL AND NOT contains(name, 'ST')
