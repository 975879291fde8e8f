-- The lines of the dated bar files, with a bad date and non-finite measures as null, and whether the key fits.
WITH measured AS (
    SELECT * REPLACE (
        try_cast(regexp_extract(trade_date, '\A(?:0000.*|([0-9]{4}-[0-9]{2}-[0-9]{2}))\z', 1) AS DATE) AS trade_date
    )
    FROM bar_files
    WHERE regexp_full_match(file_name, 'merged_stocks_data_[0-9]{8}\.csv')
)
SELECT *,
       (length(ts_code) BETWEEN 1 AND 10 AND length(cycle) BETWEEN 1 AND 10 AND trade_date IS NOT NULL) IS TRUE AS fits
FROM $finite_measures
