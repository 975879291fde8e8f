WITH framed AS (
    SELECT ts_code, trade_date, cycle, close,
           if(row_number() OVER bars >= 5, avg(close) OVER (bars ROWS 4 PRECEDING), NULL) AS ma5,
           if(row_number() OVER bars >= 20, avg(close) OVER (bars ROWS 19 PRECEDING), NULL) AS ma20,
           if(row_number() OVER bars >= 60, avg(close) OVER (bars ROWS 59 PRECEDING), NULL) AS ma60,
           stddev_samp(close) OVER (bars ROWS 19 PRECEDING) AS deviation,
           max(close) OVER (bars ROWS BETWEEN 250 PRECEDING AND 1 PRECEDING) AS prior_high
    FROM $bars_all_cycles
    WHERE close > 0
    WINDOW bars AS (PARTITION BY ts_code, cycle ORDER BY trade_date)
)
SELECT * EXCLUDE (deviation), ma20 + 2 * deviation AS band_upper, ma20 - 2 * deviation AS band_lower,
       (close > prior_high) IS TRUE AS breakout
FROM framed
