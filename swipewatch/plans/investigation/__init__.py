"""Reports and detectors for fraud investigators."""
