-- Listings per region and their shares.
-- uses: clean_batch
SELECT region, count(*) AS listings, round_even(count(*) * 100e0 / sum(count(*)) OVER () * 10, 0) / 10 AS share_pct
FROM clean_batch GROUP BY region
