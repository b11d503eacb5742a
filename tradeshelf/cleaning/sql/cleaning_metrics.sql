-- What cleaning does to each run.
-- uses: clean_runs
SELECT run_id, rows_in, count(*) AS rows_out, rows_in - count(*) AS duplicates_removed,
       round_even(count(price) * 100e0 / count(*) * 10, 0) / 10 AS priced_pct,
       round_even(avg(quality_score) * 10, 0) / 10 AS avg_quality_score
FROM clean_runs JOIN (SELECT run_id, count(*) AS rows_in FROM raw_listings GROUP BY run_id) USING (run_id)
GROUP BY run_id, rows_in
