-- The rows of `dated`, with every yyyyMMdd column as a date, or null.
SELECT COLUMNS(lambda name: NOT suffix(name, '_date')),
       try_strptime(regexp_extract(COLUMNS('_date'), '\A(?:0000.*|([0-9]{8}))\z', 1), '%Y%m%d')::DATE
FROM dated
