"""Models for the daily fact table: anomaly detection and next-day sentiment classification."""
