-- Each successful fetch once.
SELECT DISTINCT * FROM fetched_pages WHERE http_status < 400 AND html IS NOT NULL
