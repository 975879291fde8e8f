WITH RECURSIVE days AS MATERIALIZED (
    SELECT ts_code, trade_date, close, row_number() OVER code AS day_no, close - lag(close) OVER code AS move
    FROM $current_quotes
    WHERE close > 0
    WINDOW code AS (PARTITION BY ts_code ORDER BY trade_date)
),
smoothed AS (
    SELECT ts_code, trade_date, day_no, close AS ema12, close AS ema26, 0e0 AS macd_signal,
           NULL::DOUBLE AS gain, NULL::DOUBLE AS loss
    FROM days
    WHERE day_no = 1
    UNION ALL
    SELECT days.ts_code, days.trade_date, days.day_no,
           ema12 + 2 / 13 * (close - ema12) AS fast,
           ema26 + 2 / 27 * (close - ema26) AS slow,
           macd_signal + 2 / 10 * (fast - slow - macd_signal),
           coalesce(gain + (greatest(move, 0) - gain) / 14, greatest(move, 0)),
           coalesce(loss + (greatest(-move, 0) - loss) / 14, greatest(-move, 0))
    FROM smoothed JOIN days ON days.ts_code = smoothed.ts_code AND days.day_no = smoothed.day_no + 1
)
SELECT ts_code, trade_date, ema12, ema26, ema12 - ema26 AS macd, macd_signal,
       if(gain + loss = 0, 50, 100 * gain / (gain + loss)) AS rsi14
FROM smoothed
