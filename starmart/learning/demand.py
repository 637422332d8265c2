"""Forecast daily units per category as a recency-weighted linear trend times weekly seasonality.

Both components are computed from sums over days with sales, so the model is fitted in a single aggregation.
"""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.models.rules import UNKNOWN, get_product_categories
from starmart.operators.joins import lookup_join
from starmart.runtime import materialize_to_parquet

# Half-life of the exponentially decaying trend weights, measured back from the end of the history.
HALF_LIFE_DAYS = 180
# Shrinkage prior: at this many units sold, a category's own seasonality and the global seasonality have equal weight.
PRIOR_UNITS = 5000


def category_demand(
    int_order_items_enriched: DataFrame,
    dim_products: DataFrame,
    history_start: date,
    forecast_start: date,
    horizon_days: int = 28,
) -> DataFrame:
    """Return ``forecast_units`` and ``actual_units`` for ``horizon_days`` from ``forecast_start``, per category with prior sales."""
    # Days are offsets from the forecast start, so historical days are negative.
    history_offsets = np.arange((history_start - forecast_start).days, 0)
    if len(history_offsets) < 7:
        raise ValueError("A forecast needs at least a week of history")
    day_expr = f"datediff(order_purchase_ts, DATE '{forecast_start}') AS day"
    order_items_df = int_order_items_enriched.selectExpr("product_id", day_expr).filter(
        f"day >= {history_offsets[0]} AND day < {horizon_days}"
    )
    daily_sales_df = materialize_to_parquet(
        lookup_join(
            order_items_df,
            get_product_categories(dim_products, "product_id"),
            "product_id",
        )
        .fillna(UNKNOWN, "category")
        .groupBy("category", "day")
        .agg(F.count("*").alias("units"))
    )

    history_df = daily_sales_df.filter("day < 0")
    coefficients_df = history_df.groupBy("category").agg(
        *_trend_aggregates(history_offsets), *_seasonality_aggregates(history_offsets)
    )
    global_seasonality = (
        history_df.agg(*_seasonality_aggregates(history_offsets))
        .select("rhythm")
        .scalar()
    )
    weekday = F.col("day") % 7
    category_weight = F.col("history_units") / (F.col("history_units") + PRIOR_UNITS)
    seasonal_factor = category_weight * F.get("rhythm", weekday) + (
        1 - category_weight
    ) * F.get(global_seasonality, weekday)
    return (
        coefficients_df.withColumn("day", F.explode(F.lit(list(range(horizon_days)))))
        .join(daily_sales_df, ["category", "day"], "left")
        .select(
            "category",
            F.expr(f"DATE '{forecast_start}' + day AS calendar_date"),
            F.expr("coalesce(units, 0) AS actual_units"),
            F.greatest(
                F.expr("level + slope * day") * seasonal_factor, F.lit(0.0)
            ).alias("forecast_units"),
        )
    )


def _trend_aggregates(history_offsets: np.ndarray) -> list[Column]:
    """Return aggregates that fit a weighted least-squares trend: its ``level`` (intercept at day 0) and ``slope``."""
    weights = 2.0 ** (history_offsets / HALF_LIFE_DAYS)
    mean_day = float(np.average(history_offsets, weights=weights))
    weighted_units = F.pow(2.0, F.col("day") / HALF_LIFE_DAYS) * F.col("units")
    slope = F.sum(weighted_units * (F.col("day") - mean_day)) / float(
        weights @ (history_offsets - mean_day) ** 2
    )
    level = F.sum(weighted_units) / float(weights.sum()) - slope * mean_day
    return [level.alias("level"), slope.alias("slope")]


def _seasonality_aggregates(history_offsets: np.ndarray) -> list[Column]:
    """Return aggregates for ``history_units`` and ``rhythm``, the day-of-week factors relative to mean daily sales."""
    total_units = F.sum("units")
    factors = (
        F.expr(f"sum(if(pmod(day, 7) = {weekday}, units, 0))")
        / total_units
        / float(np.mean(history_offsets % 7 == weekday))
        for weekday in range(7)
    )
    return [total_units.alias("history_units"), F.array(*factors).alias("rhythm")]
