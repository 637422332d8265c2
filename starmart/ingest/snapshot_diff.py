"""Compare a table with a new snapshot to find added, removed and changed keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def diff_snapshots(
    old_df: DataFrame, new_df: DataFrame, key: str, watched: str
) -> DataFrame:
    """Return one row per non-null ``key`` whose set of distinct rows differs between two tables with the same columns.

    ``change`` is ``added``, ``removed`` or ``changed``, and ``old_rows`` and ``new_rows`` count the key's rows. For a
    changed key, ``watched_changed`` indicates whether its set of values in the ``watched`` column also differs.

    The snapshots are unioned and aggregated at successively coarser grains, which avoids joins and ``collect_set``.
    """
    unioned_df = old_df.selectExpr("*", "1 AS old_rows", "0 AS new_rows").unionByName(
        new_df.selectExpr("*", "0 AS old_rows", "1 AS new_rows")
    )
    count_exprs = [F.sum(column).alias(column) for column in ("old_rows", "new_rows")]
    any_unmatched = F.bool_or(F.expr("old_rows = 0 OR new_rows = 0"))
    per_row_df = (
        unioned_df.filter(F.col(key).isNotNull())
        .groupBy(*old_df.columns)
        .agg(*count_exprs)
    )
    per_value_df = per_row_df.groupBy(key, watched).agg(
        *count_exprs, any_unmatched.alias("differs")
    )
    per_key_df = per_value_df.groupBy(key).agg(
        *count_exprs,
        any_unmatched.alias("value_differs"),
        F.bool_or("differs").alias("differs")
    )
    return per_key_df.filter("differs").selectExpr(
        key,
        "CASE WHEN old_rows = 0 THEN 'added' WHEN new_rows = 0 THEN 'removed' ELSE 'changed' END AS change",
        "old_rows",
        "new_rows",
        "if(old_rows > 0 AND new_rows > 0, value_differs, NULL) AS watched_changed",
    )
