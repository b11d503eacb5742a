-- The columns that have missing values.
-- uses: null_percentages
SELECT column_name, round_even(share * 100, 0) / 100 AS null_pct FROM null_percentages WHERE null_pct > 0
