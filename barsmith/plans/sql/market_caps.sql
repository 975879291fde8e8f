SELECT ts_code, total_share, float_share, close,
       round_even(total_share * close * 10, 0) / 10 AS TMC,
       round_even(float_share * close * 10, 0) / 10 AS CMV
FROM $screened_universe universe LEFT JOIN $latest_quotes quotes USING (ts_code)
