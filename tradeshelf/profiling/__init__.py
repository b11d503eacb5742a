"""Data profiling for a cleaned batch: the statistical report, chart datasets and approximate aggregates."""
