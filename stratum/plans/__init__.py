"""Execution strategies (skew-safe joins, distributed ranking), the pipeline
runner and the packaged jobs."""
