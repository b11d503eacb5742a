-- Every raw price in dollars and euros. printf rounds by the exact binary value.
-- uses: fx_rates_from_json
SELECT seq,
       if(isfinite(price), printf('%.2f', price * coalesce(usd_rate, 0.012))::DOUBLE, NULL) AS price_usd,
       if(isfinite(price), printf('%.2f', price * coalesce(eur_rate, 0.011))::DOUBLE, NULL) AS price_eur
FROM raw_listings LEFT JOIN fx_rates_from_json USING (run_id)
