"""Reusable ``DataFrame -> DataFrame`` operators: time series, data quality, exploration, dimensions."""
