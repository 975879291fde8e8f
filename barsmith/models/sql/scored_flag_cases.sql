-- The unflagged snapshots that get a risk score, and whether a flag followed.
WITH known AS $fundamentals_snapshots
SELECT ts_code, trade_date, EXISTS (
    FROM known later
    WHERE later.ts_code = known.ts_code AND contains(later.name, 'ST')
      AND later.trade_date - known.trade_date BETWEEN 1 AND 180
) AS flagged_later
FROM known
WHERE NOT contains(name, 'ST') AND trade_date BETWEEN '2011-07-01' AND '2011-08-31'
