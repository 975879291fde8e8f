WITH offers AS (
    SELECT ts_code, issue_date, price
    FROM $ipo_feed
    QUALIFY row_id = max(row_id) OVER (PARTITION BY ts_code) AND price > 0 AND issue_date IS NOT NULL
),
traded AS (
    SELECT ts_code, min(trade_date) AS first_date, list(close / price ORDER BY trade_date) AS ratios,
           min(trade_date) FILTER (close < price) AS first_below_offer
    FROM offers JOIN $current_quotes quotes USING (ts_code)
    WHERE close > 0 AND trade_date >= issue_date
    GROUP BY ts_code, issue_date
    HAVING first_date - issue_date <= 30
)
SELECT ts_code, issue_date, price, coalesce(len(ratios), 0) AS day_count, first_date, ratios[1] AS ratio_1,
       ratios[20] AS ratio_20, ratios[60] AS ratio_60, ratios[250] AS ratio_250, first_below_offer
FROM offers LEFT JOIN traded USING (ts_code)
