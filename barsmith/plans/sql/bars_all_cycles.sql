WITH daily AS $current_quotes
FROM $bars_of_days
