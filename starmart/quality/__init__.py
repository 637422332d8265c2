"""Data quality: pre-load checks, post-build assertions, source freshness and profiling."""
