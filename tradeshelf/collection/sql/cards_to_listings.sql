-- A listing for every titled card.
-- uses: page_cards, successful_fetches
SELECT fetch_id, card_no, left(md5(title || '|' || supplier || '|' || category), 14) AS id, title, category,
       price_raw,
       TRY_CAST(regexp_extract(translate(price_raw, ', ', ''), '[0-9]+(\.[0-9]+)?') AS DOUBLE) AS price,
       'INR' AS currency, supplier, location,
       if(link LIKE 'http%', link, 'https://www.market.example' || link) AS url, 'market_live' AS source
FROM page_cards JOIN successful_fetches USING (fetch_id)
WHERE title <> ''
