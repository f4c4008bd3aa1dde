"""agrilake: Spark jobs for crop-market price and weather data.

Raw feed files are registered, parsed into typed, quality-flagged tables with a
version history of every correction, reconciled across sources, cleaned into
daily series and turned into features for short-term price forecasts.
"""
