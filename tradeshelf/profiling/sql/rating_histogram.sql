-- Ratings in 20 bins.
-- uses: histogram_bins
SELECT bin_no, bin_low, bin_high, listings, mean AS mean_rating FROM histogram_bins WHERE chart = 'rating'
