-- The planned pages that are not in the checkpoint.
-- uses: planned_pages
SELECT * FROM planned_pages ANTI JOIN seen_pages USING (url_id)
