"""Catalog entries, through which SQL users reach the warehouse.

Storage is the source of truth. All tables are external, so an entry can be made again at any time, and removing
one never touches a file.
"""

from collections.abc import Mapping
from uuid import uuid4

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from starmart.functions.literals import sql_text


def create_namespace(spark: SparkSession, name: str, location: str) -> None:
    if not spark.catalog.databaseExists(name):
        spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {name} LOCATION {sql_text(location)}"
        )


def register_table(spark: SparkSession, name: str, path: str, schema: str) -> None:
    """Register ``name`` as an external table over the Parquet files in ``path`` and its subdirectories."""
    if _is_registered(spark, name):
        existing_cols = [
            (row.col_name, row.data_type)
            for row in spark.sql(f"DESCRIBE {name}").collect()
        ]
        if existing_cols == [
            (field.name, field.dataType.simpleString())
            for field in StructType.fromDDL(schema)
        ]:
            spark.sql(f"ALTER TABLE {name} SET LOCATION {sql_text(path)}")
            return
        spark.sql(f"DROP TABLE {name}")
    spark.sql(
        f"CREATE TABLE {name} ({schema}) USING parquet OPTIONS (recursiveFileLookup true) LOCATION {sql_text(path)}"
    )


def register_partitions(
    spark: SparkSession,
    name: str,
    path: str,
    schema: str,
    column: str,
    locations: Mapping[int | None, str],
) -> None:
    """Register ``name`` as an external table partitioned by an integer column, with the given partition locations.

    The table is built under a temporary name and then renamed, so it may be briefly missing but is never incomplete.
    """
    tmp_name = f"{name}_{uuid4().hex[:8]}"
    partition_clauses = " ".join(
        f"PARTITION ({column} = {'NULL' if value is None else value}) LOCATION {sql_text(location)}"
        for value, location in locations.items()
    )
    table_exists = _is_registered(spark, name)
    spark.sql(
        f"CREATE TABLE {tmp_name} ({schema}) USING parquet PARTITIONED BY ({column} int) LOCATION {sql_text(path)}"
    )
    spark.sql(f"ALTER TABLE {tmp_name} ADD {partition_clauses}")
    if table_exists:
        spark.sql(f"DROP TABLE {name}")
    spark.sql(f"ALTER TABLE {tmp_name} RENAME TO {name}")


def _is_registered(spark: SparkSession, name: str) -> bool:
    """Return whether the table is in the catalog. Raise if it is not external, as the warehouse does not own it."""
    if not spark.catalog.tableExists(name):
        return False
    if spark.catalog.getTable(name).tableType != "EXTERNAL":
        raise ValueError(
            f"{name} is already in the catalog and is not a warehouse table; choose another prefix"
        )
    return True
