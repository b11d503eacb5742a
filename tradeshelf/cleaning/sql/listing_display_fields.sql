-- Display text and dates of each listing.
-- uses: clean_batch, listing_dates
SELECT id,
       if(price IS NULL, 'Get Latest Price',
          concat_ws(' / ', format('₹{:,}', round_even(price, 0)::BIGINT), unit)) AS price_text,
       concat_ws(', ', nullif(city, ''), nullif(state, '')) AS place_text,
       listed_on,
       strftime(loaded_at, '%Y%m%d_%H%M%S') AS load_stamp,
       (loaded_at::DATE - listed_on)::INT AS age_days
FROM clean_batch LEFT JOIN listing_dates USING (listed_date) LEFT JOIN scrape_runs USING (run_id)
