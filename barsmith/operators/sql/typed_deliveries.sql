-- Every delivery, with a bad date and non-finite measures as null.
WITH measured AS (FROM daily_quotes), dated AS $finite_measures
FROM $parsed_dates
