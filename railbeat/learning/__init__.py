"""Models trained on historical data: forecasts, alert limits, incident scores and daily baselines."""
