"""Prediction, clustering and anomaly detection models trained on warehouse data."""
