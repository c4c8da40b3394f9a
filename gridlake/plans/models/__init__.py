"""Forecasting, bias correction, clustering and anomaly detection models for hourly readings."""
