"""Merge-on-read upserts, whose write cost scales with the size of the changes rather than the table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from starmart.sources.warehouse import Warehouse


class UpsertTable:
    """Appends changed rows to ``<name>_changes`` and exposes them, deduplicated by key, as the view ``<name>``.

    The view keeps the first row per key, ordered by the ``precedence`` columns descending with nulls last. These
    columns must break all ties between distinct rows with the same key, which makes merges commutative and
    idempotent. Null is treated as a regular key value.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        layer: str,
        name: str,
        schema: str,
        key: Sequence[str],
        precedence: Sequence[str],
    ):
        self._changes = warehouse.table(layer, f"{name}_changes", schema)
        self._changes.create()
        order_by_sql = ", ".join(f"{column} DESC NULLS LAST" for column in precedence)
        # Spark keeps one row per key in each task before this window's shuffle, so hot keys do not cause skew.
        self._winners = f"""
            SELECT * EXCEPT (_place)
            FROM (SELECT *, row_number() OVER (PARTITION BY {", ".join(key)} ORDER BY {order_by_sql}) AS _place
                  FROM {{changes}})
            WHERE _place = 1"""
        warehouse.publish_view(
            layer, name, self._winners.format(changes=self._changes.name)
        )

    def merge(self, df: DataFrame) -> None:
        """Upsert rows by appending them to the change log. Key conflicts are resolved by precedence on read."""
        self._changes.append(df)

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        changes_df = self._changes.read()
        if self._changes.batches() == ["compacted"]:
            return changes_df
        return changes_df.sparkSession.sql(self._winners, changes=changes_df)

    def compact(self, min_batches: int = 2) -> None:
        """Rewrite the change log with only the current row per key, if it has at least ``min_batches`` batches."""
        if len(self._changes.batches()) >= min_batches:
            self._changes.replace(self.read(), "compacted")
