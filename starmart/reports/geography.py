"""Reports on zip prefix coverage, zip centroids and shipping distances."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.measures import great_circle_km, safe_divide
from starmart.operators.frames import union_all
from starmart.operators.joins import min_per_key, lookup_join
from starmart.operators.percentiles import exact_percentiles
from starmart.runtime import checkpoint_dataframe, materialize_to_parquet


def zip_prefixes_in_use(
    dim_customers: DataFrame, dim_sellers: DataFrame, raw_geolocation: DataFrame
) -> DataFrame:
    """Count customers and sellers for each zip prefix in use, and flag whether it is in the geolocation feed."""
    prefix_records = union_all(
        df.selectExpr(
            f"{prefix_expr} AS zip_prefix", f"'{kind}' AS kind", f"{id_expr} AS id"
        )
        for kind, df, prefix_expr, id_expr in (
            ("customer", dim_customers, "customer_zip_code_prefix", "customer_id"),
            ("seller", dim_sellers, "seller_zip_code_prefix", "seller_id"),
            ("point", raw_geolocation, "trim(geolocation_zip_code_prefix)", "NULL"),
        )
    )
    return (
        prefix_records.filter("zip_prefix IS NOT NULL")
        .distinct()
        .groupBy("zip_prefix")
        .agg(
            F.expr("count_if(kind = 'customer') AS customer_count"),
            F.expr("count_if(kind = 'seller') AS seller_count"),
            F.expr("bool_or(kind = 'point') AS has_geolocation"),
        )
        .filter("customer_count + seller_count > 0")
    )


def zip_centroids(raw_geolocation: DataFrame) -> DataFrame:
    """Compute each zip prefix's centroid as the median of its distinct valid points, which is robust to outliers."""
    valid_points = (
        raw_geolocation.selectExpr(
            "trim(geolocation_zip_code_prefix) AS zip_prefix",
            "geolocation_lat AS north",
            "geolocation_lng AS east",
        )
        .filter(
            "zip_prefix IS NOT NULL AND north BETWEEN -90 AND 90 AND east BETWEEN -180 AND 180"
        )
        .groupBy("zip_prefix", "north", "east")
        .count()
        .selectExpr(
            "zip_prefix", "double(north) AS north", "double(east) AS east", "count"
        )
    )
    return exact_percentiles(
        checkpoint_dataframe(valid_points),
        ["zip_prefix"],
        {"latitude": ("north", 0.5), "longitude": ("east", 0.5)},
        measures={"row_count": F.sum("count"), "point_count": F.count("*")},
    )


def with_distance(
    line_items: DataFrame,
    dim_sellers: DataFrame,
    dim_customers: DataFrame,
    raw_geolocation: DataFrame,
) -> DataFrame:
    """Add ``distance_km`` between each line item's seller and customer zip centroids; null if either is unknown."""
    centroids = materialize_to_parquet(
        zip_centroids(raw_geolocation).select("zip_prefix", "latitude", "longitude")
    )
    for entity, dimension in (("customer", dim_customers), ("seller", dim_sellers)):
        prefixes = min_per_key(
            dimension, f"{entity}_id", zip_prefix=f"{entity}_zip_code_prefix"
        )
        locations = lookup_join(prefixes, centroids, "zip_prefix", "inner").selectExpr(
            f"{entity}_id",
            f"latitude AS {entity}_latitude",
            f"longitude AS {entity}_longitude",
        )
        line_items = lookup_join(line_items, locations, f"{entity}_id")
    coordinate_cols = (
        "seller_latitude",
        "seller_longitude",
        "customer_latitude",
        "customer_longitude",
    )
    return line_items.withColumn("distance_km", great_circle_km(*coordinate_cols)).drop(
        *coordinate_cols
    )


def freight_by_distance(line_items: DataFrame, band_km: int = 250) -> DataFrame:
    """Aggregate freight and merchandise value by ``distance_km`` band for line items with non-negative freight."""
    return (
        line_items.filter("freight_value >= 0")
        .groupBy(
            F.expr(f"int(floor(distance_km / {band_km}) * {band_km})").alias("band_km")
        )
        .agg(
            F.count("*").alias("line_count"),
            F.sum("freight_value").alias("freight_value"),
            F.sum("price").alias("merchandise_value"),
            safe_divide(F.sum("freight_value"), F.count("*")).alias("mean_freight"),
            F.avg("distance_km").alias("mean_km"),
        )
    )
