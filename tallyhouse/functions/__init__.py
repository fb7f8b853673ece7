"""Column expressions. All are native to Spark and independent of the session time zone."""
