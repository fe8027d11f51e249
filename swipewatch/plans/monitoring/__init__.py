"""Monitoring of data quality, data volumes and model input distributions."""
