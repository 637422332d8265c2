"""Exact percentiles for groups of any size.

Spark's ``percentile`` holds all distinct values of a group in one task's memory. Here, a first pass uses a quantile
sketch of each group to bracket every target rank. The second pass snaps values outside the brackets to the bracket
edges, which preserves their order and the values at the target ranks, and counts equal values before the shuffle.
Only a small fraction of each group is left to sort.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.joins import lookup_join
from starmart.runtime import materialize_to_parquet

# Half the width of a bracket, in units of the sketch's rank error: one for that error, one for the adjacent value
# needed for interpolation, and two as a safety margin.
_BRACKET_ERROR_MULTIPLIER = 4


def exact_percentiles(
    df: DataFrame,
    group_by: Sequence[str],
    percentiles: Mapping[str, tuple[str, float]],
    measures: Mapping[str, Column] | None = None,
    accuracy: int = 10_000,
) -> DataFrame:
    """Return one row per group with the exact ``percentiles`` and any ordinary aggregates in ``measures``.

    ``percentiles`` maps an output name to a double column and a fraction p. The result is the value at zero-based
    position p(n - 1) of the group's n non-null values, interpolated linearly; null if there are none. ``accuracy``
    trades sketch size against the number of values left to sort, and never changes the result.
    """
    measures = measures or {}
    columns = list(dict.fromkeys(column for column, _ in percentiles.values()))
    fractions = [
        sorted(p for source, p in percentiles.values() if source == column)
        for column in columns
    ]
    count_columns = [f"_size{index}" for index in range(len(columns))]

    sketches = df.groupBy(*group_by).agg(
        *(measure.alias(name) for name, measure in measures.items()),
        *(
            F.count(column).alias(count_column)
            for column, count_column in zip(columns, count_columns)
        ),
        *(
            F.percentile_approx(
                column, _bracket_fractions(targets, accuracy), accuracy
            ).alias(f"_edges{index}")
            for index, (column, targets) in enumerate(zip(columns, fractions))
        ),
    )
    snapped_values = [
        F.struct(
            F.lit(index).alias("_column"),
            _snap_to_brackets(column, index, len(fractions[index]), accuracy).alias(
                "_value"
            ),
        )
        for index, column in enumerate(columns)
    ]
    passthrough_aggs = [
        F.first(name).alias(name) for name in (*measures, *count_columns)
    ]
    value_window = Window.partitionBy(*group_by, "_column").orderBy(
        F.asc_nulls_last("_value")
    )
    # Materialize the sketches so Spark knows their size. If small, they are broadcast and the input is not shuffled.
    ranked = (
        lookup_join(
            df.select(*group_by, *columns),
            materialize_to_parquet(sketches),
            group_by,
            "inner",
            nulls_match=True,
        )
        .select(
            *group_by, *measures, *count_columns, F.inline(F.array(*snapped_values))
        )
        .groupBy(*group_by, "_column", "_value")
        .agg(F.count("*").alias("_copies"), *passthrough_aggs)
        .repartition(*group_by)
        .withColumn("_through", F.sum("_copies").over(value_window))
    )
    return ranked.groupBy(*group_by).agg(
        *passthrough_aggs[: len(measures)],
        *(
            _interpolate(columns.index(column), p).alias(name)
            for name, (column, p) in percentiles.items()
        ),
    )


def _bracket_fractions(fractions: Sequence[float], accuracy: int) -> list[float]:
    margin = _BRACKET_ERROR_MULTIPLIER / accuracy
    return [
        edge for p in fractions for edge in (max(p - margin, 0.0), min(p + margin, 1.0))
    ]


def _snap_to_brackets(
    column: str, index: int, num_brackets: int, accuracy: int
) -> Column:
    """Snap values outside the brackets to the next higher edge, or else the last edge. Small groups are unchanged."""
    value = F.col(column)
    edges = F.col(f"_edges{index}")
    snapped = F.when(value.isNull() | (F.col(f"_size{index}") <= accuracy), value)
    for bracket in range(num_brackets):
        snapped = snapped.when(
            value <= edges[2 * bracket + 1], F.greatest(value, edges[2 * bracket])
        )
    return snapped.otherwise(edges[2 * num_brackets - 1])


def _interpolate(index: int, fraction: float) -> Column:
    position = f"{fraction!r}D * (_size{index} - 1)"
    lower = f"min(if(_column = {index} AND _through > floor({position}), _value, NULL))"
    upper = f"min(if(_column = {index} AND _through > ceil({position}), _value, NULL))"
    return F.expr(f"{lower} + ({upper} - {lower}) * first({position} % 1)")
