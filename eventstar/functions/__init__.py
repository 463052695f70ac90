"""Column-to-Column helpers; every one stays a built-in Spark expression (no Python UDF)."""
