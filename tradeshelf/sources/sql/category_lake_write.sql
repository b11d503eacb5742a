-- The totals of each folder of the lake.
-- uses: clean_runs
SELECT nullif(category, '') AS category, run_id, count(*) AS listings, count(price) AS priced_listings,
       coalesce(sum(price), 0) AS price_total, count(*) - count(price_bucket) AS null_buckets
FROM clean_runs GROUP BY ALL
