"""Data sources and sinks: feeds, CSV files, warehouse tables and relational databases."""
