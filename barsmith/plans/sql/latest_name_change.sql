SELECT * EXCLUDE (row_id)
FROM $typed_name_changes
WHERE ts_code[1] NOT IN ('T', 'A', '9', '8', '7')
QUALIFY row_number() OVER (PARTITION BY ts_code ORDER BY ann_date DESC NULLS LAST, row_id DESC) = 1
