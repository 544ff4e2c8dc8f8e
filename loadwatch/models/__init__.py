"""Anomaly detection models: isolation forests, expected volumes and the bad-load classifier."""
