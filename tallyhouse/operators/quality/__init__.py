"""Scored data quality checks, distribution drift detection and quality run history."""
