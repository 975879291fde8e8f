"""Model training and scoring jobs for market data."""
