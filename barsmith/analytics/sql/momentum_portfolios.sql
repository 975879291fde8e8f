WITH growths AS $monthly_growth,
formed AS (
    SELECT months.month_end, ts_code, product(growth) AS past
    FROM (SELECT DISTINCT month_end FROM growths) months
    JOIN growths ON date_diff('month', growths.month_end, months.month_end) BETWEEN 1 AND 6
    GROUP BY ALL
    HAVING count(*) = 6
),
sorted AS (
    SELECT *,
           1 + 5 * (row_number() OVER (month ORDER BY round(past, 8), ts_code) - 1) // count(*) OVER month AS quintile
    FROM formed
    WINDOW month AS (PARTITION BY month_end)
)
SELECT month_end, quintile::INT AS quintile, count(*) AS code_count, avg(past) AS past_growth,
       avg(coalesce(growth, 1)) AS held_growth
FROM sorted LEFT JOIN growths USING (month_end, ts_code)
GROUP BY ALL
