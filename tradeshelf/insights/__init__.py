"""Analyses across runs and sources: price history, entity resolution and imputation models."""
