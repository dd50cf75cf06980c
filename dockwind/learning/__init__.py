"""Models trained on the readings: station types, forecasting, imputation and anomaly detection."""
