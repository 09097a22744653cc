"""Air quality: pollution hotspots, risk and weather indices, trends and forecasts."""
