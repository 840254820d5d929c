"""Transformations and model fitting for any DataFrame of numeric columns."""
