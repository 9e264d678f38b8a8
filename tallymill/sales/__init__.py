"""Point-of-sale analytics: reports, trends, customer value, forecasts and anomaly detection."""
