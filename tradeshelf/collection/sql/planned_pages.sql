-- Three search pages for each distinct target.
SELECT DISTINCT 'https://dir.market.example/search?ss=' || term || '&page=' || page_no AS url,
       left(md5(url), 14) AS url_id, term, category, page_no
FROM (SELECT *, unnest([1, 2, 3]) AS page_no FROM crawl_targets)
