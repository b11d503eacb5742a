-- Pages, cards and filled fields per run and card selector.
-- uses: page_cards, successful_fetches
SELECT run_id, coalesce(selector_no, 0) AS selector_no, count(DISTINCT fetch_id) AS pages, count(card_no) AS cards,
       count(nullif(title, '')) AS with_title, count(nullif(price_raw, '')) AS with_price,
       count(nullif(supplier, '')) AS with_supplier, count(nullif(location, '')) AS with_location
FROM successful_fetches LEFT JOIN page_cards USING (fetch_id)
GROUP BY ALL
