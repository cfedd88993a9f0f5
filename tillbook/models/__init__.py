"""Models trained on transactions: forecasts, segments, scores and recommendations."""
