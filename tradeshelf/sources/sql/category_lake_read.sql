-- The history of one category.
-- uses: clean_runs
SELECT run_id, id, category, title, supplier, price, quality_score FROM clean_runs WHERE category = 'textile-fabric'
