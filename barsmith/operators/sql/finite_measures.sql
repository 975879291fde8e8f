-- The rows of `measured`, with non-finite measures as null.
SELECT * EXCLUDE (open, high, low, close, pre_close, change, pct_chg, vol, amount),
       nullif(nullif(nullif(
           COLUMNS(['open', 'high', 'low', 'close', 'pre_close', 'change', 'pct_chg', 'vol', 'amount']),
           'nan'), 'inf'), '-inf')
FROM measured
