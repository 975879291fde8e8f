SELECT ts_code, industry,
       CASE WHEN industry IS NULL THEN 'unlabelled'
            WHEN ts_code[6] IN ('0', '5') THEN 'test'
            ELSE 'train' END AS data_split
FROM (SELECT DISTINCT ts_code FROM company_profiles) LEFT JOIN $latest_fundamentals known USING (ts_code)
