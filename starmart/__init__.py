"""PySpark pipeline that builds a tested star schema from marketplace feeds."""
