-- Attempts and pages of each run by outcome.
SELECT run_id, count(*) AS attempts,
       count(*) FILTER (http_status = 429) AS throttled,
       count(*) FILTER (http_status >= 500) AS server_errors,
       count(*) FILTER (http_status IS NULL) AS unanswered,
       count(DISTINCT url) AS pages,
       count(DISTINCT url) FILTER (ok AND attempt = 1) AS first_try,
       count(DISTINCT url) FILTER (ok) - first_try AS recovered,
       count(DISTINCT url) - count(DISTINCT url) FILTER (ok) AS lost
FROM (SELECT DISTINCT *, http_status < 400 AND html IS NOT NULL AS ok FROM fetched_pages)
GROUP BY run_id
