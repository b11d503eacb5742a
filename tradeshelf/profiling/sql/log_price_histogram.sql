-- Each category's prices in 25 bins on a log scale.
-- uses: histogram_bins
SELECT panel AS category_label, bin_no, bin_low, bin_high, listings FROM histogram_bins WHERE chart = 'price'
