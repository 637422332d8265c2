"""Incremental order items fact build, whose cost scales with the micro-batch rather than all orders and customers."""

from pyspark.sql import DataFrame

from starmart.models import marts, staging
from starmart.models.star import LANDING_TABLES, MODELS, Star
from starmart.operators.joins import lookup_join
from starmart.runtime import run_concurrently, materialize_to_parquet
from starmart.sources.extracts import table_path
from starmart.sources.files import HadoopFileSystem, fingerprint
from starmart.sources.warehouse import Warehouse

LINE_FACT_SCHEMA = (
    "order_item_key string, order_id string, order_item_id int, customer_key string, product_key string, "
    "seller_key string, order_purchase_date_key int, order_status string, "
    "price decimal(12,2), freight_value decimal(12,2), item_total_value decimal(13,2)"
)


class LineFactBuilder:
    """Builds fact rows from key lookup tables cached in ``live.<entity>_keys``, rebuilt only if the extract changes."""

    def __init__(self, warehouse: Warehouse, folder: str):
        star = Star.open(warehouse.spark, folder)
        fs = HadoopFileSystem(warehouse.spark, folder)
        source_tables = MODELS["fact_order_items"].upstream.intersection(
            LANDING_TABLES
        ) - {"raw_order_items"}
        version = fingerprint(
            file
            for name in source_tables
            for file in fs.data_files(table_path(folder, name))
        )
        lookup_builders = {
            "order": lambda: marts.build_order_keys(
                star["stg_orders"], star["dim_customers"]
            ),
            "product": lambda: star["dim_products"].select("product_id", "product_key"),
            "seller": lambda: star["dim_sellers"].select("seller_id", "seller_key"),
        }

        def get_or_build_lookup(entity: str) -> DataFrame:
            table = warehouse.table("live", f"{entity}_keys")
            if not table.exists() or not table.batches(version):
                table.replace(lookup_builders[entity](), version)
            return table.read()

        self._keys = dict(
            zip(
                lookup_builders,
                run_concurrently(warehouse.spark, get_or_build_lookup, lookup_builders),
            )
        )

    def __call__(self, raw_order_items: DataFrame) -> DataFrame:
        """Build fact rows for a batch of order items, first filtering each lookup table to the IDs in the batch."""
        items = materialize_to_parquet(staging.stg_order_items(raw_order_items))

        def filter_lookup(entity: str) -> DataFrame:
            ids = materialize_to_parquet(items.select(f"{entity}_id").distinct())
            return materialize_to_parquet(
                lookup_join(self._keys[entity], ids, f"{entity}_id", "left_semi")
            )

        return marts.build_order_items_fact(
            items, *run_concurrently(items.sparkSession, filter_lookup, self._keys)
        )
