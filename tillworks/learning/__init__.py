"""Forecasts and models. Each trains only on data from before its cutoff and returns actuals alongside predictions."""
