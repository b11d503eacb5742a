-- The repeated ids, and how many versions of each there are.
-- uses: records_to_clean
SELECT id, count(*) AS copies, count(DISTINCT run_id) AS runs,
       count(DISTINCT (title, category, price_raw, price, currency, unit, moq, supplier, city, state, location,
                       rating, response_rate_pct, response_time, certification, years_in_business, listed_date,
                       source, url)) AS versions,
       min(seq) AS first_seq, max(seq) AS last_seq
FROM records_to_clean GROUP BY id HAVING copies > 1
