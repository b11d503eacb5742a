"""Build lookup tables from logged API responses and join them to listings."""
