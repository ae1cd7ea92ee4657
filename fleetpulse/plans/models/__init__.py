"""Fleet models: usage clustering, fault risk, load forecasting and anomaly detection."""
