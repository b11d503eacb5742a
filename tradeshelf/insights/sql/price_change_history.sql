-- Each change of a listing's price between the runs that priced it.
-- uses: clean_runs
SELECT id, run_id, lag(run_id) OVER by_run AS previous_run_id, lag(price) OVER by_run AS old_price,
       price AS new_price, 100 * (new_price - old_price) / old_price AS change_pct
FROM clean_runs WHERE price IS NOT NULL
WINDOW by_run AS (PARTITION BY id ORDER BY run_id)
QUALIFY new_price <> old_price
