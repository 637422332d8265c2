"""Deterministic sampling of orders and their related rows, as a small, referentially consistent input for test builds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.frames import union_all
from starmart.operators.joins import lookup_join
from starmart.quality.assertions import Models
from starmart.runtime import run_concurrently
from starmart.sources import extracts
from starmart.sources.feeds import CATEGORY_TRANSLATIONS

# Tables that have an order ID, mapped to their row count column in the report.
_ORDER_COUNT_COLUMNS = {
    "raw_orders": "order_rows",
    "raw_order_items": "item_rows",
    "raw_order_payments": "payment_rows",
    "raw_order_reviews": "review_rows",
}
# Parent tables of the above, mapped to (child table, foreign key, row count column in the report).
_REFERENCED_TABLES = {
    "raw_customers": ("raw_orders", "customer_id", "customer_rows"),
    "raw_products": ("raw_order_items", "product_id", "product_rows"),
    "raw_sellers": ("raw_order_items", "seller_id", "seller_rows"),
}


def is_sampled(column: str, fraction: float) -> Column:
    """Return whether an ID is in the sample. This depends only on the ID's hash, so a larger fraction gives a superset."""
    return F.col(column).isNotNull() & (
        F.shiftrightunsigned(F.xxhash64(column), 11) < int(fraction * 2**53)
    )


def write_order_sample(
    source: Models, target_dir: str, fraction: float
) -> dict[str, DataFrame]:
    """Write about ``fraction`` of the orders and their related rows as a new extract, and return its tables.

    The category translations are copied in full so that every model can be built from the sample.
    """
    spark = source["raw_orders"].sparkSession
    sampled_tables = {}

    def write_table(name: str, df: DataFrame) -> None:
        df.write.parquet(extracts.table_path(target_dir, name))
        sampled_tables[name] = extracts.read_table(spark, target_dir, name)

    def write_child_table(name: str) -> None:
        # The hash filter drops most rows during the scan; the semi join then removes orphan rows.
        candidates_df = source[name].filter(is_sampled("order_id", fraction))
        write_table(
            name,
            _filter_referenced_rows(
                candidates_df, sampled_tables["raw_orders"], "order_id"
            ),
        )

    def write_parent_table(name: str) -> None:
        child_table, join_key, _ = _REFERENCED_TABLES[name]
        write_table(
            name,
            _filter_referenced_rows(
                source[name], sampled_tables[child_table], join_key
            ),
        )

    write_table(
        "raw_orders", source["raw_orders"].filter(is_sampled("order_id", fraction))
    )
    run_concurrently(
        spark,
        write_child_table,
        [name for name in _ORDER_COUNT_COLUMNS if name not in sampled_tables],
    )
    run_concurrently(spark, write_parent_table, _REFERENCED_TABLES)
    write_table(
        CATEGORY_TRANSLATIONS.landing_name, source[CATEGORY_TRANSLATIONS.landing_name]
    )
    return sampled_tables


def count_rows_per_order(tables: Models) -> DataFrame:
    """Count each order ID's rows in every order table, and the customer, product and seller rows they reference."""
    count_dfs = {
        name: tables[table].selectExpr("order_id", "1L AS count")
        for table, name in _ORDER_COUNT_COLUMNS.items()
    }
    for table, (child_table, join_key, name) in _REFERENCED_TABLES.items():
        references_df = tables[child_table].select("order_id", join_key).distinct()
        count_dfs[name] = lookup_join(
            references_df, tables[table].groupBy(join_key).count(), join_key, "inner"
        ).drop(join_key)
    unioned_df = union_all(
        df.withColumn("tally", F.lit(name)) for name, df in count_dfs.items()
    )
    sum_exprs = (
        F.expr(f"sum(if(tally = '{name}', count, 0)) AS {name}") for name in count_dfs
    )
    return unioned_df.groupBy("order_id").agg(*sum_exprs)


def _filter_referenced_rows(
    df: DataFrame, references_df: DataFrame, join_key: str
) -> DataFrame:
    return lookup_join(
        df, references_df.select(join_key).distinct(), join_key, "left_semi"
    )
