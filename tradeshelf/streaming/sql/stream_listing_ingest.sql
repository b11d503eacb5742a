-- Each run's clean batch once all records have arrived.
-- uses: clean_runs
SELECT run_id, id, seq, title, supplier, category_label, city, region, price, price_anomaly, price_bucket,
       quality_score
FROM clean_runs
