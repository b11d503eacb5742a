-- Each id with the least id and the number of ids that it reaches through shared addresses.
WITH RECURSIVE addresses AS (
    SELECT DISTINCT id, url FROM raw_listings WHERE url <> ''
), links AS (
    SELECT DISTINCT a.id AS reached, b.id AS neighbour FROM addresses a JOIN addresses b USING (url)
    WHERE a.id <> b.id
), reach AS (
    SELECT DISTINCT id, id AS reached FROM raw_listings
    UNION
    SELECT id, neighbour FROM reach JOIN links USING (reached)
)
SELECT id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY id
