WITH lines AS (
    SELECT line_id, file_name, string_split(line_text, ',') AS cells,
           suffix(first(line_text) OVER file, ',cycle') AS has_cycle
    FROM history_lines
    WHERE regexp_full_match(file_name, 'merged_stocks_data_[0-9]{8}\.csv')
    WINDOW file AS (PARTITION BY file_name ORDER BY line_id)
    QUALIFY row_number() OVER file > 1 AND line_text <> '' AND NOT prefix(line_text, 'ts_code,')
),
parsed AS (
    SELECT *,
           if(has_cycle,
              try_strptime(regexp_extract(cells[2], '\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z'), '%Y-%m-%d'),
              try_strptime(regexp_extract(cells[2], '\A[0-9]{8}\z'), '%Y%m%d'))::DATE AS day,
           [try_cast(regexp_extract(cell, '\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z') AS DOUBLE)
            FOR cell IN cells[3:11]] AS figures
    FROM lines
),
judged AS (
    SELECT *,
           CASE WHEN len(cells) <> if(has_cycle, 12, 11) THEN 'field_count'
                WHEN cells[1] = '' THEN 'code'
                WHEN day IS NULL OR prefix(cells[2], '0000') THEN 'date'
                WHEN len([1 FOR cell IN cells[3:11] IF cell <> '']) > len([1 FOR x IN figures IF isfinite(x)])
                    THEN 'number'
                WHEN cells[12] = '' THEN 'cycle' END AS problem
    FROM parsed
)
SELECT line_id, file_name, problem, sound.* EXCLUDE (line_id)
FROM judged LEFT JOIN (
    SELECT line_id, cells[1] AS ts_code, day AS trade_date, figures[1] AS open, figures[2] AS high, figures[3] AS low,
           figures[4] AS close, figures[5] AS pre_close, figures[6] AS change, figures[7] AS pct_chg, figures[8] AS vol,
           figures[9] AS amount, cells[12] AS cycle
    FROM judged
    WHERE problem IS NULL
) sound USING (line_id)
