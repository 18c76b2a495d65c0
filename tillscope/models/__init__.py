"""Statistical models of sales: levels and trends, effects, store comparisons and forecasts."""
