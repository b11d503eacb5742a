-- Listings and their median price per category and month.
-- uses: clean_batch, listing_dates
WITH months AS (
    SELECT category, date_trunc('month', listed_on)::DATE AS listed_month, count(*) AS listings,
           count(price) AS priced_listings, median(price) AS median_price
    FROM clean_batch JOIN listing_dates USING (listed_date) GROUP BY ALL
)
SELECT m.*, m.median_price / earlier.median_price AS price_ratio
FROM months m LEFT JOIN months earlier
  ON earlier.category IS NOT DISTINCT FROM m.category AND earlier.listed_month + INTERVAL 1 MONTH = m.listed_month
