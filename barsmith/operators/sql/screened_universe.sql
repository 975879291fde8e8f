WITH candidates AS $current_fundamentals
FROM $passing_screens
