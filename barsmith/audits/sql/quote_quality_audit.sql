FROM (
    SELECT ts_code, trade_date, row_id, unnest([
        if(list_count([open, high, low, close, pre_close, change, pct_chg, vol, amount]) < 9, 'missing', NULL),
        if(open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 OR pre_close <= 0, 'price_not_positive', NULL),
        if(high < open OR high < close OR high < low OR low > open OR low > close, 'range', NULL),
        if(vol < 0 OR amount < 0, 'negative_volume', NULL),
        if(abs(close - pre_close - change) > 0.0055, 'change_mismatch', NULL),
        if(pre_close > 0 AND abs((close - pre_close) / pre_close * 100 - pct_chg) > 0.01, 'pct_mismatch', NULL)
    ]) AS rule
    FROM $current_deliveries
)
WHERE rule IS NOT NULL
