WITH unfit AS (
    FROM (
        SELECT line_id, unnest([
            if(coalesce(ts_code, '') = '', 'code_missing', NULL),
            if(coalesce(trade_date, '') = '', 'date_missing', NULL),
            if(coalesce(cycle, '') = '', 'cycle_missing', NULL),
            if(length(ts_code) > 10, 'code_too_long', NULL),
            if(length(cycle) > 10, 'cycle_too_long', NULL),
            if(trade_date <> '' AND (length(trade_date) = 10 AND try_cast(trade_date AS DATE)::TEXT = trade_date)
                IS NOT TRUE,
               'date_invalid', NULL)
        ]) AS rule
        FROM bar_files
    )
    WHERE rule IS NOT NULL
),
repeated AS (
    SELECT line_id, 'duplicate_key' AS rule
    FROM bar_files ANTI JOIN unfit USING (line_id)
    QUALIFY count(*) OVER (PARTITION BY file_name, ts_code, trade_date, cycle) > 1
)
SELECT line_id, rule, file_name, ts_code, trade_date, cycle
FROM (FROM unfit UNION ALL FROM repeated) JOIN bar_files USING (line_id)
