WITH reached AS (FROM $reached_pages WHERE endpoint = 'name_changes'),
pulls AS (SELECT pull_id, bool_or(len(items) = 0) AS complete FROM reached GROUP BY ALL),
entries AS (
    SELECT pull_id, page_offset, fields, unnest(range(len(items)))::INT AS item_no,
           json_extract_string(unnest(items), '$$[*]') AS cells
    FROM reached
)
SELECT pull_id, page_offset, item_no,
       cells[list_position(fields, 'ts_code')] AS ts_code,
       cells[list_position(fields, 'name')] AS name,
       cells[list_position(fields, 'ann_date')] AS ann_date,
       cells[list_position(fields, 'change_reason')] AS change_reason,
       complete
FROM entries JOIN pulls USING (pull_id)
