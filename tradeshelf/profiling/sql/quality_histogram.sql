-- Completeness scores in 20 bins.
-- uses: histogram_bins
SELECT bin_no, bin_low, bin_high, listings, mean AS mean_score FROM histogram_bins WHERE chart = 'score'
