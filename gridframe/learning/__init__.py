"""Models trained on hourly data: typical days, shortage risk, imputation, anomaly detection and synthetic weather."""
