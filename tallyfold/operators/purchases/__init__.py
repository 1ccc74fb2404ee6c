"""Operators over a purchase log: labels, sales, cohorts, baskets and time series."""
