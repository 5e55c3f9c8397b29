"""Input readers and output writers for any Spark-compatible file system."""
