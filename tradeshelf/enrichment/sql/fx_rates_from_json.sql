-- Each run's exchange rates.
WITH answers AS (
    SELECT run_id, if(json_valid(fx_payload), fx_payload, NULL)::JSON AS answer FROM scrape_runs
), quotes AS (
    SELECT run_id, [
        if((answer ->> '$.result') = 'success' AND json_type(rate) IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
           TRY_CAST(rate AS DOUBLE), NULL)
        FOR rate IN [answer -> '$.rates.USD', answer -> '$.rates.EUR']
    ] AS quoted
    FROM answers
)
SELECT run_id, coalesce(quoted[1], 0.012) AS usd_rate, coalesce(quoted[2], 0.011) AS eur_rate,
       quoted[1] IS NULL AS usd_fallback, quoted[2] IS NULL AS eur_fallback
FROM quotes
