"""Data-quality checks that a batch must pass before it is loaded. All checks run in a single pass over the data."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.literals import sql_text, sql_string_literals
from starmart.sources.feeds import Feed

# SQL lambda that maps a check's aggregated metrics and its index in the check list to a result struct.
_CHECK_RESULT_SQL = """
    (tally, index) -> if(
        size(tally.missing) = 0,
        struct(index + 1 AS position,
               tally.name AS check_name,
               tally.failed = 0 AS passed,
               tally.failed AS failed_rows,
               replace(replace(tally.details, '{failed}', tally.failed), '{rows}', row_count) AS details),
        struct(index + 1 AS position,
               tally.name_if_missing AS check_name,
               false AS passed,
               row_count AS failed_rows,
               replace(replace(tally.details_if_missing, '{missing}', array_join(tally.missing, ', ')),
                       '{quoted}', array_join(transform(tally.missing, name -> quote(name)), ', ')) AS details))"""


@dataclass(frozen=True)
class Check:
    """A named aggregate expression that counts failures. The check passes when the count is zero.

    ``details`` supports the ``{failed}`` and ``{rows}`` placeholders. If any of ``columns`` is missing from the batch,
    the check fails every row instead of raising. It is then reported with ``name_if_missing`` and
    ``details_if_missing``, where ``{missing}`` and ``{quoted}`` expand to the unquoted and quoted missing column names.
    """

    name: str
    failed_rows: Column
    details: str = "{failed} of {rows} rows failed"
    columns: tuple[str, ...] = ()
    name_if_missing: str | None = None
    details_if_missing: str = "column {missing} missing"


def not_null(column: str) -> Check:
    return Check(
        f"not_null:{column}",
        F.expr(f"count_if({column} IS NULL)"),
        f"{{failed}} null values in {column}",
        (column,),
    )


def unique(*columns: str, among: str = "true") -> Check:
    """Build a check that counts duplicate rows after the first for each key, treating nulls as equal.

    Only rows matching the SQL predicate ``among`` have their keys shuffled, so it must match every row whose key is
    duplicated.
    """
    return Check(
        f"unique:{'+'.join(columns)}",
        F.expr(
            f"count_if({among}) - count(DISTINCT if({among}, struct({', '.join(columns)}), NULL))"
        ),
        f"{{failed}} duplicate rows on {list(columns)}",
        columns,
        name_if_missing=f"unique:{list(columns)}",
        details_if_missing="missing columns [{quoted}]",
    )


def accepted_values(column: str, values: Iterable[str]) -> Check:
    """Build a check that counts non-null values with no exact match in ``values``."""
    accepted = sorted(values)
    return Check(
        f"accepted_values:{column}",
        F.expr(f"count_if({column} NOT IN ({sql_string_literals(accepted)}))"),
        f"{{failed}} rows with {column} outside {accepted}",
        (column,),
    )


def row_count_min(minimum: int) -> Check:
    """Build a check that requires at least ``minimum`` rows. The failure count is the shortfall."""
    return Check(
        "row_count_min",
        F.expr(f"greatest({minimum} - count(*), 0)"),
        f"{{rows}} rows loaded, expected >= {minimum}",
    )


def row_rule(rule: str, column: str, predicate: Column) -> Check:
    """Build a custom check named ``<rule>:<column>`` that counts rows where ``predicate`` is false."""
    return Check(
        f"{rule}:{column}",
        F.count_if(~predicate),
        f"{{failed}} rows with {column} not {rule}",
        (column,),
    )


def feed_checks(feed: Feed, duplicate_filter: str = "true") -> list[Check]:
    """Return the feed's pre-load checks in reporting order."""
    checks = [not_null(column) for column in feed.required]
    if feed.key:
        checks.append(unique(*feed.key, among=duplicate_filter))
    checks += [
        accepted_values(column, values) for column, values in feed.accepted.items()
    ]
    if feed.min_rows:
        checks.append(row_count_min(feed.min_rows))
    return checks


def run_checks(
    df: DataFrame,
    checks: Sequence[Check],
    by: Sequence[str] = (),
    header: str | None = None,
    measures: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return one row per check: ``position``, ``check_name``, ``passed``, ``failed_rows`` and ``details``.

    Each row also includes the batch's ``row_count``, ``gate_passed``, ``rows_rejected`` (the sum of all failures) and
    any additional ``measures``. With ``by``, each group is checked as a separate batch. ``header`` names an array
    column listing each row's source columns; a column is missing from a batch if none of its rows lists it.
    """
    measures = measures or {}
    batch_metrics = df.groupBy(*by).agg(
        F.count("*").alias("row_count"),
        F.array(*(_tally(check, df.columns, header) for check in checks)).alias(
            "_tallies"
        ),
        *(measure.alias(name) for name, measure in measures.items()),
    )
    return batch_metrics.withColumn(
        "_results", F.expr(f"transform(_tallies, {_CHECK_RESULT_SQL})")
    ).selectExpr(
        *by,
        "inline(_results)",
        "row_count",
        "array_min(_results.passed) AS gate_passed",
        "reduce(_results.failed_rows, 0L, (total, failed) -> total + failed) AS rows_rejected",
        *measures,
    )


def _tally(check: Check, columns: Sequence[str], header: str | None) -> Column:
    """Build an aggregate struct of a check's ``failed`` count, ``missing`` columns, names and message templates."""

    def missing_sql(column: str) -> str:
        in_header = (
            f"bool_or(array_contains({header}, '{column}'))" if header else "true"
        )
        return f"if({column in columns} AND {in_header}, NULL, '{column}')"

    metadata = {
        "name": check.name,
        "details": check.details,
        "name_if_missing": check.name_if_missing or check.name,
        "details_if_missing": check.details_if_missing,
    }
    failed_count = check.failed_rows if set(check.columns) <= set(columns) else F.lit(0)
    return F.struct(
        F.zeroifnull(failed_count).cast("bigint").alias("failed"),
        F.expr(
            f"array_compact(array({', '.join(map(missing_sql, check.columns))})::ARRAY<STRING>) AS missing"
        ),
        *(F.expr(f"{sql_text(text)} AS {name}") for name, text in metadata.items()),
    )
