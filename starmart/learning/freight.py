"""Predict the freight cost of order items, to impute missing charges and detect outliers."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import timestamp_ntz_literal
from starmart.learning.fitting import feature_vector, with_ridge_prediction
from starmart.operators.joins import min_per_key, lookup_join
from starmart.runtime import checkpoint_dataframe

# Carriers charge by weight or volume and by distance, and the cost grows sublinearly with each.
_FEATURES = (
    "kg",
    "sqrt(kg)",
    "sqrt(litres)",
    "distance_km",
    "sqrt(distance_km)",
    "kg * distance_km",
    "ln(1 + price)",
)


def expected_freight(
    order_items_df: DataFrame, raw_products: DataFrame, cutoff: datetime
) -> DataFrame:
    """Train on enriched order items purchased before ``cutoff``, and return ``predicted_freight`` for those purchased since.

    ``order_items_df`` must also have ``distance_km``. Non-positive weights and dimensions are treated as missing.
    """
    size_columns = ("product_length_cm", "product_height_cm", "product_width_cm")
    product_sizes_df = raw_products.selectExpr(
        "product_id",
        "if(product_weight_g > 0, double(product_weight_g) / 1000, NULL) AS kg",
        f"if(least({', '.join(size_columns)}) > 0, {' * '.join(f'double({column})' for column in size_columns)} / 1000, NULL) AS litres",
    )
    flagged_df = order_items_df.withColumn(
        "is_past", F.col("order_purchase_ts") < timestamp_ntz_literal(cutoff)
    ).filter("is_past IS NOT NULL")
    output_columns = ("order_id", "order_item_id", "product_id", "freight_value")
    features_df = checkpoint_dataframe(
        lookup_join(
            flagged_df,
            min_per_key(product_sizes_df, "product_id", kg="kg", litres="litres"),
            "product_id",
        ).select(*output_columns, "is_past", "kg", "litres", "distance_km", "price")
    ).withColumn("features", feature_vector(_FEATURES))
    training_df = features_df.filter(
        "is_past AND freight_value >= 0"
    ).withColumnRenamed("freight_value", "label")
    predictions_df = with_ridge_prediction(
        training_df, features_df.filter("NOT is_past"), "estimate"
    )
    return predictions_df.selectExpr(
        *output_columns, "greatest(estimate, 0D) AS predicted_freight"
    )
