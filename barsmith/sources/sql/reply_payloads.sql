-- Every call, with the `fields` and `items` of its body if that is sound.
WITH documents AS (
    SELECT *, if(error_text IS NULL AND json_valid(body), body, NULL)::JSON AS document FROM vendor_replies
),
checked AS (
    SELECT *, json_type(document, '/fields') = 'ARRAY' AND json_type(document, '/items') = 'ARRAY' AS sound
    FROM documents
)
SELECT * EXCLUDE (body, document, sound),
       if(sound, json_extract_string(document, '$$.fields[*]'), NULL) AS fields,
       if(sound, json_extract(document, '$$.items[*]'), NULL) AS items
FROM checked
