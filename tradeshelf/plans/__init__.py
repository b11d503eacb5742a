"""End-to-end jobs that chain collection, cleaning, loading and profiling."""
