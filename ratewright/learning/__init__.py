"""Models fitted to the rates: trends, forecasts, clusters, risk and anomaly scores."""
