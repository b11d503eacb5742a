-- Every record's clamped rating, response tier and supplier maturity.
-- uses: records_to_clean
SELECT seq,
       CASE WHEN rating < 1 THEN 1 WHEN rating > 5 THEN 5 ELSE rating END AS rating,
       response_rate_pct,
       CASE WHEN response_rate_pct < 0 THEN NULL WHEN response_rate_pct < 60 THEN 'Low'
            WHEN response_rate_pct < 80 THEN 'Medium' WHEN response_rate_pct < 95 THEN 'High'
            WHEN response_rate_pct < 101 THEN 'Excellent' END AS response_tier,
       years_in_business,
       CASE WHEN years_in_business > 15 THEN 'Veteran' WHEN years_in_business > 7 THEN 'Established'
            WHEN years_in_business > 3 THEN 'Growing' WHEN years_in_business > 0 THEN 'Startup'
       END AS supplier_maturity
FROM records_to_clean
