WITH moves AS (
    SELECT ts_code, industry, returns.trade_date, pct_chg
    FROM $daily_returns returns JOIN $latest_fundamentals known USING (ts_code)
),
pairs AS (
    SELECT own.ts_code, peer.ts_code AS peer_code, industry, count(*) AS day_count,
           corr(own.pct_chg, peer.pct_chg) AS correlation
    FROM moves own JOIN moves peer USING (industry, trade_date)
    WHERE own.ts_code <> peer.ts_code
    GROUP BY ALL
    HAVING day_count >= 60 AND min(own.pct_chg) < max(own.pct_chg) AND min(peer.pct_chg) < max(peer.pct_chg)
)
SELECT *, (row_number() OVER (PARTITION BY ts_code ORDER BY round(correlation, 12) DESC, peer_code))::INT AS place
FROM pairs
QUALIFY place <= 5
