"""Bike-share station feeds: import, monitoring, usage and forecasts."""
