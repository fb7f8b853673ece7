"""Data sources and sinks: files, topics, databases and persisted tables."""
