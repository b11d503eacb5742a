-- The key columns that have missing values, by severity.
-- uses: null_percentages
SELECT column_name, share AS null_pct,
       CASE WHEN share > 20 THEN 'high' WHEN share > 10 THEN 'medium' ELSE 'low' END AS severity
FROM null_percentages
WHERE share > 0
  AND column_name IN ('price', 'rating', 'response_rate_pct', 'years_in_business', 'city', 'price_usd')
