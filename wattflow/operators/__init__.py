"""Analytical operators over readings: aggregations, ordered-series operators and models."""
