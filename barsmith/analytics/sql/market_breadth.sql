WITH days AS (
    SELECT trade_date, count(*) FILTER (pct_chg > 0) AS advancers, count(*) FILTER (pct_chg < 0) AS decliners,
           count(*) FILTER (pct_chg = 0) AS unchanged, median(pct_chg) AS median_pct_chg,
           list(amount ORDER BY amount DESC) FILTER (amount > 0) AS amounts
    FROM $current_quotes
    GROUP BY ALL
)
SELECT * EXCLUDE (amounts),
       (sum(advancers - decliners) OVER (ORDER BY trade_date))::BIGINT AS advance_decline_line,
       coalesce(list_sum(amounts), 0) AS amount_sum,
       list_sum(amounts[:(len(amounts) + 9) // 10]) / list_sum(amounts) AS top_tenth_share
FROM days
