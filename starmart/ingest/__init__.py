"""Feed ingestion into the landing tables, with data quality checks and audit logging."""
