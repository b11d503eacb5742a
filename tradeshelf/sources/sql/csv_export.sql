-- The clean table after a trip through CSV, which turns empty text into null.
-- uses: clean_listings
SELECT CASE WHEN COLUMNS(*)::VARCHAR <> '' THEN COLUMNS(*) END FROM clean_listings
