"""Spark ML models trained on records and service call history."""
