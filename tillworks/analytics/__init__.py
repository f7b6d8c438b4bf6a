"""Trend, product, customer and market basket analytics built on the Silver tables and Gold marts."""
