"""Surrogate keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder for null key components. Keys already stored in other systems depend on this exact value.
NULL_KEY_PART = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*columns: str) -> Column:
    """Return a deterministic key: the hex MD5 of the business key columns, cast to strings and joined by hyphens."""
    parts = (
        F.coalesce(F.col(column).cast("string"), F.lit(NULL_KEY_PART))
        for column in columns
    )
    return F.md5(F.concat_ws("-", *parts))
