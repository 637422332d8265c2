"""Money totals, ratios, sketches and distances."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TOTAL_TYPE = "decimal(22,2)"
EARTH_RADIUS_KM = 6371.0


def to_money_total(amount: Column | str) -> Column:
    """A total in the warehouse's money type, 0 where there was nothing to add."""
    return F.coalesce(amount, F.lit(0)).cast(MONEY_TOTAL_TYPE)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null if ``denominator`` is 0. Decimal division would lose precision."""
    numerator, denominator = (
        F.col(value) if isinstance(value, str) else value
        for value in (numerator, denominator)
    )
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def distinct_sketch(column: str) -> str:
    """Return SQL for a mergeable HyperLogLog sketch of distinct non-null values (about 0.8% standard error).

    Values are hashed first because ``hll_sketch_agg`` supports few types and ignores empty strings.
    """
    return f"hll_sketch_agg(if({column} IS NULL, NULL, xxhash64({column})), 14)"


def great_circle_km(
    latitude_a: str, longitude_a: str, latitude_b: str, longitude_b: str
) -> Column:
    """Return the haversine distance in km between points given in degrees: exactly 0 if equal, null if one is null."""
    sin_half_dlat = F.sin(F.radians(F.col(latitude_b) - F.col(latitude_a)) / 2)
    sin_half_dlon = F.sin(F.radians(F.col(longitude_b) - F.col(longitude_a)) / 2)
    haversine = (
        sin_half_dlat**2
        + F.cos(F.radians(latitude_a)) * F.cos(F.radians(latitude_b)) * sin_half_dlon**2
    )
    return (
        2
        * EARTH_RADIUS_KM
        * F.asin(F.sqrt(F.when(haversine > 1, 1.0).otherwise(haversine)))
    )
