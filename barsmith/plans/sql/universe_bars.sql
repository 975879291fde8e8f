WITH daily AS $universe_history
FROM $bars_of_days
