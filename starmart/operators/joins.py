"""Skew-tolerant joins."""

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from functools import lru_cache
from threading import Lock

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.packing import pack, get_string_columns, unpack
from starmart.operators.bloom import build_bloom_predicate
from starmart.runtime import run_concurrently, materialize_to_parquet

# Approximate row count at which a key is considered hot, and the sampling fraction used to detect such keys.
HOT_KEY_ROWS = 10_000
_SAMPLED_SHARE = 0.01
# Only the most frequent keys are handled; each remaining key is too small a fraction of the table to matter.
_MAX_HOT_KEYS = 200
# Salts hash to arbitrary partitions, so several per partition are needed to balance the load.
_SALTS_PER_PARTITION = 8
# Approximate ratio of in-memory size to compressed file size.
_SIZE_EXPANSION_FACTOR = 4
# Maximum number of override rows (tens of megabytes) that ``join_with_derived_default`` broadcasts.
_MOST_EXCEPTIONS = 500_000
# Metadata that marks the columns packed by ``partitioned_once``.
_PACKED_METADATA = {"packed": True}


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
    ids: Sequence[str] = (),
) -> DataFrame:
    """Equi-join ``rows`` to ``table`` so that adaptive query execution (AQE) can split hot keys in ``rows``.

    Spark splits a skewed partition only if both sides come straight from a shuffle and no later step relies on the
    join's partitioning. Aggregating on the join key before or after the join prevents this and sends every row of
    the hot key to one task. Adding the key's hash to the join condition does not change the result, but gives the
    join a distinct partitioning. Spark still broadcasts ``table`` if its measured size is small enough.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. String columns in ``ids`` are packed for the shuffle.
    """
    if ids:
        left_ids = get_string_columns(rows, ids)
        right_ids = get_string_columns(table, ids)
        joined = lookup_join(
            pack(rows, *left_ids),
            pack(table, *right_ids),
            on,
            how,
            nulls_match=nulls_match,
        )
        return unpack(
            joined,
            *(column for column in joined.columns if column in left_ids + right_ids),
        )
    keys = [on] if isinstance(on, str) else list(on)
    for key in keys:
        left_type = dict(rows.dtypes)[key]
        right_type = dict(table.dtypes)[key]
        if left_type != right_type:
            raise TypeError(
                f"{key} is {left_type} on one side and {right_type} on the other; their hashes would differ"
            )
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    equality_op = "<=>" if nulls_match else "="
    conditions = [f"{key} {equality_op} {alias}" for key, alias in key_aliases.items()]
    conditions.append(
        f"xxhash64({', '.join(key_aliases)}) = xxhash64({', '.join(key_aliases.values())})"
    )
    return rows.join(
        table.withColumnsRenamed(key_aliases), F.expr(" AND ".join(conditions)), how
    ).drop(*key_aliases.values())


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "left",
    *,
    spread_by: Sequence[str],
    keys_from: DataFrame | None = None,
    table_keys_from: DataFrame | None = None,
    ids: Sequence[str] = (),
) -> DataFrame:
    """Run an inner or left ``lookup_join`` after sampling for hot keys. Sampling never affects the result.

    Hot keys in ``rows`` are salted with a hash of the ``spread_by`` columns, which also helps when the skew is below
    the AQE thresholds. If a side is expensive to compute, pass ``keys_from`` to sample instead of ``rows``, or
    ``table_keys_from`` instead of ``table``.

    Spark cannot split the right side of a left outer join. However, rows whose key is hot in ``table`` are
    guaranteed to match, so they go through an inner join, where Spark can split both sides.

    A ``table`` from ``partitioned_once`` is reshuffled only if there is a hot key.
    """
    partitioned = table
    table = unpack(table, *_packed_columns(table))
    if _is_small(table):
        return lookup_join(rows, table, key, how)
    table_keys = table if table_keys_from is None else table_keys_from
    sides = [
        rows if keys_from is None else keys_from,
        table_keys if how == "left" else None,
    ]
    left_hot_keys, right_hot_keys = run_concurrently(
        table.sparkSession, lambda side: _find_hot_keys(side, key), sides
    )

    if (
        key in _packed_columns(partitioned)
        and key in ids
        and not (left_hot_keys or right_hot_keys)
    ):
        return _join_on_packed_key(rows, partitioned, key, how, ids)

    join_keys = [key]
    if left_hot_keys:
        num_salts = _salt_count(key, left_hot_keys, _shuffle_partitions(table))
        rows = rows.withColumn("_salt", F.pmod(F.hash(*spread_by), num_salts))
        table = table.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        join_keys.append("_salt")
    if not right_hot_keys:
        return lookup_join(rows, table, join_keys, how, ids=ids).drop("_salt")
    is_right_hot = F.col(key).isNotNull() & F.col(key).isin(*right_hot_keys)
    hot_joined = lookup_join(
        rows.filter(is_right_hot),
        table.filter(is_right_hot),
        join_keys,
        "inner",
        ids=ids,
    )
    rest_joined = lookup_join(
        rows.filter(~is_right_hot), table.filter(~is_right_hot), join_keys, how, ids=ids
    )
    return rest_joined.unionByName(hot_joined).drop("_salt")


def join_with_derived_default(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    default: Column,
    *,
    spread_by: Sequence[str],
    keys_from: DataFrame,
) -> DataFrame:
    """Left join to a key-value table whose value usually equals ``default``, an expression derived from ``key``.

    Only the keys are shuffled, to find the overrides: keys that are missing from the table, duplicated or mapped to
    a non-default value. The overrides are then broadcast, so ``rows`` is not shuffled. If they are too many or
    include a hot key, this falls back to a ``salted_join`` on the full table, with the same result. ``keys_from``
    must contain every key in ``rows``.
    """
    can_optimize = not (
        rows.isStreaming or _is_small(table) or _broadcast_threshold(table) <= 0
    )
    overrides = (
        _find_default_overrides(keys_from, table, key, default)
        if can_optimize
        else None
    )
    if overrides is None:
        return salted_join(rows, table, key, spread_by=spread_by, keys_from=keys_from)
    (value_column,) = table.drop(key).columns
    joined = lookup_join(
        rows, F.broadcast(overrides.withColumn("_exception", F.lit(True))), key
    )
    uses_default = F.col(key).isNotNull() & F.col("_exception").isNull()
    return joined.withColumn(
        value_column, F.when(uses_default, default).otherwise(F.col(value_column))
    ).drop("_exception")


def bloom_filtered_join(
    rows: DataFrame, table: DataFrame, key: str, *, ids: Sequence[str] = ()
) -> DataFrame:
    """Left join to a materialized table that few rows match. Rows ruled out by a Bloom filter skip the shuffle."""
    if _is_small(table):
        return lookup_join(rows, table, key)
    may_match = build_bloom_predicate(rows, table, [key])
    joined = lookup_join(rows.filter(may_match), table, key, ids=ids)
    return joined.unionByName(rows.filter(~may_match), allowMissingColumns=True)


def join_aggregates(
    rows: DataFrame,
    aggregates: DataFrame,
    key: str,
    *,
    sampled: Mapping[str, DataFrame],
    ids: Sequence[str] = (),
) -> DataFrame:
    """Left join to ``aggregates`` just grouped by ``key``, reusing their partitioning unless there is a hot key.

    ``sampled`` maps key columns to the tables to sample for hot keys: those whose duplicates fan out a key's rows.
    If ``key`` is a string column in ``ids``, it must already be packed in ``aggregates``. ``rows`` may come from
    ``partitioned_once``.
    """
    if _has_hot_keys(sampled):
        return lookup_join(
            unpack(rows, *_packed_columns(rows)), aggregates, key, ids=ids
        )
    return _join_on_packed_key(rows, aggregates, key, "left", ids)


@contextmanager
def partitioned_once(
    table: DataFrame, key: str, *, sampled: Mapping[str, DataFrame], ids: Sequence[str]
) -> Iterator[DataFrame]:
    """Yield ``table`` repartitioned by ``key``, so ``salted_join`` and ``join_aggregates`` calls share one shuffle.

    Its ``ids`` are packed, and its partitions are cached until the context exits; lost partitions are recomputed.
    See ``join_aggregates`` for ``sampled``. If it has a hot key, or ``sampled[key]`` is small, ``table`` is yielded
    unchanged so that each join can still split or broadcast it.
    """
    string_columns = get_string_columns(table, ids)
    if key not in string_columns or _is_small(sampled[key]) or _has_hot_keys(sampled):
        yield table
        return
    packed = pack(table, *string_columns)
    for column in string_columns:
        packed = packed.withMetadata(column, _PACKED_METADATA)
    partitioned = packed.repartition(_shuffle_partitions(table), key).persist()
    try:
        # Spark uses a cached DataFrame's partitioning only after the cache is materialized.
        partitioned.count()
        yield partitioned
    finally:
        partitioned.unpersist()


def flag_possible_duplicates(
    rows: DataFrame, keys: Sequence[str], name: str
) -> DataFrame:
    """Add a boolean column ``name`` that is true for every row with duplicate ``keys``, treating nulls as equal.

    For a large table, only the key hashes are shuffled and false positives are rare; a small table has every row
    flagged. Callers must confirm duplicates with an exact count over the flagged rows.
    """
    if _is_small(rows):
        return rows.withColumn(name, F.lit(True))
    hashed = rows.withColumn("_key_hash", F.xxhash64(*keys))
    duplicate_hashes = materialize_to_parquet(
        hashed.groupBy("_key_hash")
        .count()
        .filter("count > 1")
        .select("_key_hash", F.lit(True).alias(name))
    )
    return (
        lookup_join(hashed, duplicate_hashes, "_key_hash")
        .withColumn(name, F.col(name).isNotNull())
        .drop("_key_hash")
    )


def min_per_key(table: DataFrame, key: str, **columns: str) -> DataFrame:
    """Return one row per ``key`` with the minimum non-null value of each column, aliased to its keyword.

    Dimensions may contain duplicate keys; joining to this result avoids fan-out.
    """
    return table.groupBy(key).agg(
        *(F.min(column).alias(name) for name, column in columns.items())
    )


def _join_on_packed_key(
    rows: DataFrame, table: DataFrame, key: str, how: str, ids: Sequence[str]
) -> DataFrame:
    """Join directly to a table whose ``key`` is packed. A side already partitioned by that key is not reshuffled."""
    string_columns = get_string_columns(rows, ids)
    joined = pack(rows, *string_columns).join(table, key, how)
    return unpack(joined, *string_columns, *_packed_columns(joined))


def _packed_columns(table: DataFrame) -> list[str]:
    return [field.name for field in table.schema if field.metadata == _PACKED_METADATA]


def _find_default_overrides(
    rows: DataFrame, table: DataFrame, key: str, default: Column
) -> DataFrame | None:
    """Return the left join result for keys in ``rows`` that override ``default``, or None if too large to broadcast."""
    (value_column,), string_columns = table.drop(key).columns, get_string_columns(
        table, [key]
    )
    table_keys = table.select(
        key, F.col(value_column).eqNullSafe(default).alias("is_usual")
    )
    all_keys = pack(
        table_keys.unionByName(rows.select(key), allowMissingColumns=True).filter(
            F.col(key).isNotNull()
        ),
        *string_columns,
    )
    key_stats = all_keys.groupBy(key).agg(
        F.expr("count(is_usual) AS listings"),
        F.expr("bool_and(is_usual) AS usual"),
        F.expr("bool_or(is_usual IS NULL) AS used"),
    )
    override_keys = materialize_to_parquet(
        unpack(
            key_stats.filter("used AND NOT (listings = 1 AND usual)"), *string_columns
        ).select(key, "listings")
    )
    total_rows, max_rows_per_key = override_keys.selectExpr(
        "zeroifnull(sum(greatest(listings, 1)))", "zeroifnull(max(listings))"
    ).first()
    if total_rows > _MOST_EXCEPTIONS or max_rows_per_key >= HOT_KEY_ROWS:
        return None
    matched = lookup_join(
        table, F.broadcast(override_keys.select(key)), key, "left_semi"
    )
    return materialize_to_parquet(
        matched.unionByName(
            override_keys.filter("listings = 0").select(key), allowMissingColumns=True
        )
    )


def _has_hot_keys(sampled: Mapping[str, DataFrame]) -> bool:
    return any(_find_hot_keys(table, column) for column, table in sampled.items())


def _find_hot_keys(table: DataFrame | None, key: str) -> dict[object, int]:
    """Return hot keys with their sampled row counts. Skips small tables, and streams, which cannot be sampled."""
    if table is None or table.isStreaming or _is_small(table):
        return {}
    sample = table.select(key).dropna().sample(fraction=_SAMPLED_SHARE, seed=0)
    counts = sample.groupBy(key).agg(F.count("*").alias("_rows"))
    hot_keys = counts.filter(F.col("_rows") >= HOT_KEY_ROWS * _SAMPLED_SHARE).orderBy(
        F.desc("_rows")
    )
    lock, cached_results = _get_sample_cache_entry(
        hot_keys.semanticHash(), hash(frozenset(hot_keys.inputFiles()))
    )
    with lock:
        if not cached_results:
            cached_results.append(dict(hot_keys.take(_MAX_HOT_KEYS)))
    return cached_results[0]


@lru_cache(maxsize=64)
def _get_sample_cache_entry(
    plan: int, files: int
) -> tuple[AbstractContextManager, list[dict[object, int]]]:
    """Return a sample's lock and result cache, so each key column is sampled once across a build's fact tables."""
    return Lock(), []


def _salt_count(
    key: str, hot_keys: Mapping[object, int], num_partitions: int
) -> Column:
    """Return the salt count for a row's key. Hot keys split a fixed budget by frequency, which bounds replication."""
    salts_per_row = _SALTS_PER_PARTITION * num_partitions / sum(hot_keys.values())
    salts_by_key = F.map_from_arrays(
        F.lit(list(hot_keys)),
        F.lit(
            [math.ceil(row_count * salts_per_row) for row_count in hot_keys.values()]
        ),
    )
    return F.when(F.col(key).isin(*hot_keys), salts_by_key[F.col(key)]).otherwise(1)


def _is_small(table: DataFrame) -> bool:
    """Return whether the estimated in-memory size of all the table's sources is within the broadcast threshold."""
    threshold = _broadcast_threshold(table)
    sources = table._jdf.queryExecution().analyzed().collectLeaves()
    return (
        _SIZE_EXPANSION_FACTOR
        * sum(
            sources.apply(index).stats().sizeInBytes()
            for index in range(sources.size())
        )
        <= threshold
    )


def _shuffle_partitions(table: DataFrame) -> int:
    return int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _broadcast_threshold(table: DataFrame) -> int:
    return (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
