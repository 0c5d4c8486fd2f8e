"""Joins, window calculations and quantiles that stay parallel under data skew."""
