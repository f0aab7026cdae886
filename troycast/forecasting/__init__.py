"""Recursive multi-step forecasting of the price in a target month."""
