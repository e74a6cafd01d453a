"""Weather history models: seasonality, climate clusters, fair heat levels, change points and next-day forecasts."""
