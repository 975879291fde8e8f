WITH entries AS (
    SELECT pull_id, ts_code, fields, unnest(range(len(items)))::INT AS item_no,
           json_extract_string(unnest(items), '$$[*]') AS cells
    FROM $history_answers
),
numbers AS (
    SELECT *, [try_cast(regexp_extract(cell, '\A[0-9.eE+-]+\z') AS DOUBLE) FOR cell IN cells] AS figures FROM entries
),
measured AS (
    SELECT pull_id, ts_code, item_no,
           cells[list_position(fields, 'trade_date')] AS trade_date,
           figures[list_position(fields, 'open')] AS open,
           figures[list_position(fields, 'high')] AS high,
           figures[list_position(fields, 'low')] AS low,
           figures[list_position(fields, 'close')] AS close,
           figures[list_position(fields, 'pre_close')] AS pre_close,
           figures[list_position(fields, 'change')] AS change,
           figures[list_position(fields, 'pct_chg')] AS pct_chg,
           figures[list_position(fields, 'vol')] AS vol,
           figures[list_position(fields, 'amount')] AS amount
    FROM numbers
),
dated AS $finite_measures
FROM $parsed_dates
