-- Each supplier's listing count and mean price.
-- uses: summarised_products
SELECT name, city, state, rating, response_rate_pct, years_in_business,
       count(*) AS listing_count,
       round(round(avg(price) * 100, 5)) / 100 AS avg_price
FROM (SELECT supplier_id, price FROM summarised_products) JOIN stored_suppliers USING (supplier_id)
GROUP BY ALL
