"""Batch workflows, with one package each for traffic, air quality and passengers."""
