"""Transform topic messages into windowed metrics, alerts and dashboard statistics."""
