-- New, continuing, returned and dropped listings per run.
WITH sightings AS (
    SELECT DISTINCT run_id, id, dense_rank() OVER (ORDER BY run_id) AS run_no,
           run_id = min(run_id) OVER (PARTITION BY id) AS is_new
    FROM raw_listings
)
SELECT s.run_id, count(*) AS listings, count(*) FILTER (s.is_new) AS new_listings, count(earlier.id) AS continuing,
       count(*) FILTER (NOT s.is_new AND earlier.id IS NULL) AS returned,
       lag(count(*), 1, 0) OVER (ORDER BY s.run_id) - count(earlier.id) AS dropped
FROM sightings s LEFT JOIN sightings earlier ON earlier.id = s.id AND earlier.run_no = s.run_no - 1
GROUP BY s.run_id
