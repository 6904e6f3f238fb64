"""Estimation, forecasting and pattern detection models built on warehouse data."""
