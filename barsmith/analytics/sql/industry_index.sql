WITH days AS (
    SELECT industry, quotes.trade_date, count(*) AS member_count, sum(float_share * pre_close) AS weight_sum,
           sum(float_share * pre_close * pct_chg) / sum(float_share * pre_close) AS pct_chg
    FROM $current_quotes quotes
    ASOF JOIN $fundamentals_snapshots known ON quotes.ts_code = known.ts_code AND quotes.trade_date > known.trade_date
    WHERE industry IS NOT NULL AND float_share > 0 AND pre_close > 0 AND quotes.pct_chg > -100
    GROUP BY ALL
)
SELECT *, 1000 * product(1 + pct_chg / 100) OVER (PARTITION BY industry ORDER BY trade_date) AS index_level FROM days
