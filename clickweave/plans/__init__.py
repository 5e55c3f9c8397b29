"""End-to-end jobs that read a data directory and write models, datasets and metrics."""
