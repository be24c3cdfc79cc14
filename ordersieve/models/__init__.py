"""Models for payment failure prediction, volume forecasting and data quality anomaly detection."""
