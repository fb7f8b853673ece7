"""Machine learning models built on the marts and the monitored tables."""
