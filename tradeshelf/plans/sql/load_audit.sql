-- The audit log after every run is loaded in turn.
-- uses: clean_runs
SELECT run_id, started_at, loaded_at AS finished_at, 'etl_loader' AS source, records_in,
       (SELECT count(*) FROM (
            SELECT id FROM stored_products
            UNION
            SELECT id FROM clean_runs c WHERE c.run_id <= runs.run_id AND title IS NOT NULL AND supplier IS NOT NULL
       )) AS records_out,
       'success' AS status
FROM (SELECT run_id, count(DISTINCT id) AS records_in FROM raw_listings GROUP BY run_id) runs
LEFT JOIN scrape_runs USING (run_id)
