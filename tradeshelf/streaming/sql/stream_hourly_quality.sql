-- Volume and quality per hour and source once all records have arrived.
-- uses: clean_records
SELECT date_trunc('hour', scraped_at) AS window_start, source, count(*) AS records, count(price) AS priced,
       count(*) FILTER (price_anomaly) AS anomalies, avg(quality_score) AS avg_quality_score
FROM clean_records GROUP BY ALL
