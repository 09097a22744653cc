"""Passengers: feature engineering, fare statistics and the survival model."""
