-- Each listing date text that is exactly a valid date, with that date.
SELECT DISTINCT listed_date, TRY_CAST(listed_date AS DATE) AS listed_on
FROM raw_listings
WHERE length(listed_date) = 10 AND TRY_CAST(listed_date AS DATE)::VARCHAR = listed_date
