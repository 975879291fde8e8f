SELECT pulled_at::DATE AS pull_date, hour(pulled_at)::INT AS pull_hour, count(*) AS delivery_count,
       count(*) FILTER (trade_date IS NULL) AS bad_date_count, count(*) FILTER (close IS NULL) AS no_close_count,
       count(*) FILTER (pulled_at::DATE > trade_date) AS late_count,
       max(pulled_at::DATE - trade_date)::INT AS max_lag_days
FROM (SELECT DISTINCT * FROM $typed_deliveries)
GROUP BY 1, 2
