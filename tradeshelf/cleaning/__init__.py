"""Deduplication, repair, binning and quality scoring of listing records."""
