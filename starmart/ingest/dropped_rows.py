"""Identify rows that the watermark load of dated order files silently drops, without running the load."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.literals import sql_string_literals
from starmart.ingest.control import INITIAL_WATERMARK
from starmart.operators.frames import create_small_dataframe, union_all
from starmart.operators.joins import min_per_key, lookup_join
from starmart.operators.ranking import top_per_group
from starmart.sources.feeds import ORDERS

_PURCHASE_TIME_COLUMN = ORDERS.watermark_column


def find_dropped_rows(extracts_df: DataFrame) -> DataFrame:
    """Return rows filtered out by their file's ``watermark``, with a ``reason`` based on previously loaded files.

    Reasons are ``no_time`` (null purchase timestamp), ``late_order`` (order not previously loaded), ``repeat``
    (exact duplicate of a loaded row) and ``lost_update`` (order previously loaded with different values).
    """
    # The acceptance results are small enough to broadcast: one row per extract date.
    orders_df = extracts_df.join(
        F.broadcast(evaluate_file_acceptance(extracts_df)), "extract_date"
    )
    is_new = F.expr(f"coalesce({_PURCHASE_TIME_COLUMN} > watermark, false)")
    # Loaded rows are unique: each is later than all previous watermarks and has no duplicate within its file.
    loaded_df = orders_df.filter(is_new & F.col("accepted")).select(
        *ORDERS.columns, F.col("extract_date").alias("row_landed")
    )
    dropped_df = lookup_join(
        orders_df.filter(~is_new),
        min_per_key(loaded_df, "order_id", order_landed="row_landed"),
        "order_id",
    )
    return lookup_join(
        dropped_df, loaded_df, list(ORDERS.columns), nulls_match=True
    ).selectExpr(
        "extract_date",
        "order_id",
        "order_status",
        _PURCHASE_TIME_COLUMN,
        "watermark",
        f"""CASE WHEN {_PURCHASE_TIME_COLUMN} IS NULL THEN 'no_time'
                 WHEN row_landed < extract_date THEN 'repeat'
                 WHEN order_landed < extract_date THEN 'lost_update'
                 ELSE 'late_order' END AS reason""",
    )


def evaluate_file_acceptance(extracts_df: DataFrame) -> DataFrame:
    """Return the ``watermark`` in effect for each file and whether its batch is ``accepted``.

    A file depends on earlier files only through the watermark: it is rejected if its latest violation is after the
    watermark. A violation's timestamp is the purchase time of an invalid row, or the second-latest purchase time of
    a duplicate key. Spark can therefore aggregate all files at once to two timestamps each, which the driver then
    processes in date order.
    """
    invalid_condition = " OR ".join(
        [f"{column} IS NULL" for column in ORDERS.required]
        + [
            f"{column} NOT IN ({sql_string_literals(values)})"
            for column, values in ORDERS.accepted.items()
        ]
    )
    latest_two_df = top_per_group(
        extracts_df, ["extract_date", *ORDERS.key], [F.desc(_PURCHASE_TIME_COLUMN)], 2
    )
    timestamps_df = union_all(
        df.selectExpr(
            "extract_date",
            _PURCHASE_TIME_COLUMN,
            f"if({is_violation}, {_PURCHASE_TIME_COLUMN}, NULL) AS offence",
        )
        for df, is_violation in (
            (extracts_df, invalid_condition),
            (latest_two_df, "position = 2"),
        )
    )
    results, watermark = [], INITIAL_WATERMARK
    for extract_date, max_purchase_ts, max_violation_ts in sorted(
        timestamps_df.groupBy("extract_date")
        .agg(F.max(_PURCHASE_TIME_COLUMN), F.max("offence"))
        .collect()
    ):
        accepted = max_violation_ts is None or max_violation_ts <= watermark
        results.append((extract_date, watermark, accepted))
        if accepted and max_purchase_ts is not None:
            watermark = max(watermark, max_purchase_ts)
    return create_small_dataframe(
        extracts_df.sparkSession,
        results,
        "extract_date date, watermark timestamp_ntz, accepted boolean",
    )
