"""Data-quality assertions on built models. Each can list its violations and passes when it has none.

``run_assertions`` counts the failures of a whole suite with one scan per model and no joins. The scans emit only the
values relevant to an assertion, and these are partially aggregated before the single large shuffle, so hot keys
cause no skew. A key column is shuffled once, regardless of how many assertions refer to it.
"""

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import ClassVar, NamedTuple, Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.literals import sql_string_literals
from starmart.functions.packing import pack
from starmart.models.staging import View
from starmart.operators.frames import union_all
from starmart.operators.joins import lookup_join


class Models(Protocol):
    """A lookup of DataFrames by model name, such as a ``Star`` or a plain dictionary."""

    def __getitem__(self, name: str, /) -> DataFrame: ...


class ValueQuery(NamedTuple):
    """Selects ``value`` from the rows of ``model`` that match ``condition``. Both are SQL expressions."""

    model: str
    condition: str
    value: str = "NULL"


@dataclass(frozen=True)
class Assertion(ABC):
    model: str
    column: str

    # SQL template for the failure count per distinct value. Placeholder {i} is its row count in value query i.
    failures: ClassVar[str] = "{0}"

    @property
    @abstractmethod
    def test(self) -> str:
        """The test name shown in reports."""

    @property
    def reads(self) -> frozenset[str]:
        return frozenset(query.model for query in self.probes())

    @abstractmethod
    def probes(self) -> list[ValueQuery]:
        """Return the value queries to run in the suite's shared scans. Values are compared against the last query."""

    @abstractmethod
    def violations(self, models: Models) -> DataFrame:
        """Return one row per failure."""


@dataclass(frozen=True)
class _RowAssertion(Assertion):
    @property
    @abstractmethod
    def broken(self) -> str:
        """SQL predicate that matches violating rows."""

    def probes(self) -> list[ValueQuery]:
        return [ValueQuery(self.model, self.broken)]

    def violations(self, models: Models) -> DataFrame:
        return models[self.model].filter(self.broken)


@dataclass(frozen=True)
class NotNull(_RowAssertion):
    test: ClassVar[str] = "not_null"

    @property
    def broken(self) -> str:
        return f"{self.column} IS NULL"


@dataclass(frozen=True)
class AcceptedRange(_RowAssertion):
    """Non-null values must be within the given bounds. ``read_as`` is SQL that parses the column as a number."""

    minimum: float | None = None
    maximum: float | None = None
    inclusive: bool = True
    read_as: str | None = None

    test: ClassVar[str] = "accepted_range"

    @property
    def value(self) -> str:
        return self.read_as or self.column

    @property
    def below(self) -> str:
        return (
            "false"
            if self.minimum is None
            else f"{self.value} {'<' if self.inclusive else '<='} {self.minimum}"
        )

    @property
    def above(self) -> str:
        return (
            "false"
            if self.maximum is None
            else f"{self.value} {'>' if self.inclusive else '>='} {self.maximum}"
        )

    @property
    def broken(self) -> str:
        return f"{self.below} OR {self.above}"


@dataclass(frozen=True)
class NoRowsWhere(_RowAssertion):
    """A named row-level business rule: no row may match the SQL ``condition``."""

    name: str
    condition: str

    @property
    def test(self) -> str:
        return self.name

    @property
    def broken(self) -> str:
        return self.condition


@dataclass(frozen=True)
class Unique(Assertion):
    """Non-null values must be unique. Each duplicated value is one failure, reported with its ``row_count``."""

    test: ClassVar[str] = "unique"
    failures: ClassVar[str] = "if({0} > 1, 1, 0)"

    def probes(self) -> list[ValueQuery]:
        return [ValueQuery(self.model, f"{self.column} IS NOT NULL", self.column)]

    def violations(self, models: Models) -> DataFrame:
        return _value_counts(models, *self.probes()).filter("row_count > 1")


@dataclass(frozen=True)
class AcceptedValues(Assertion):
    """Non-null values must be in ``values``. Each other value is one failure, reported with its ``row_count``."""

    values: tuple[str, ...]

    test: ClassVar[str] = "accepted_values"
    failures: ClassVar[str] = "1"

    def probes(self) -> list[ValueQuery]:
        return [
            ValueQuery(
                self.model,
                f"{self.column} NOT IN ({sql_string_literals(self.values)})",
                self.column,
            )
        ]

    def violations(self, models: Models) -> DataFrame:
        return _value_counts(models, *self.probes())


@dataclass(frozen=True)
class Relationship(Assertion):
    """Non-null foreign keys must exist in the ``parent`` model. ``parent_column`` defaults to ``column``."""

    parent: str
    parent_column: str | None = None

    test: ClassVar[str] = "relationships"
    failures: ClassVar[str] = "if({1} = 0, {0}, 0)"

    def probes(self) -> list[ValueQuery]:
        parent_key = self.parent_column or self.column
        return [
            ValueQuery(self.model, f"{self.column} IS NOT NULL", self.column),
            ValueQuery(self.parent, f"{parent_key} IS NOT NULL", parent_key),
        ]

    def violations(self, models: Models) -> DataFrame:
        child, parent = self.probes()
        child_df = models[child.model].filter(child.condition)
        join_key = (
            F.col(parent.value)
            .try_cast(child_df.schema[self.column].dataType)
            .alias(self.column)
        )
        return lookup_join(
            child_df,
            models[parent.model].select(join_key).distinct(),
            self.column,
            "left_anti",
        )


@dataclass(frozen=True)
class NoRowsFrom(Assertion):
    """A named custom assertion whose ``query`` returns the violations. ``also_reads`` lists its other input models."""

    name: str
    query: Callable[[Models], DataFrame]
    also_reads: tuple[str, ...] = ()

    @classmethod
    def sql(cls, name: str, query: str) -> "NoRowsFrom":
        """Build an assertion from Spark SQL with placeholders like ``{fact_orders}``. The first one is its model."""
        view = View(query)
        if not view.inputs:
            raise ValueError(f"Assertion {name} names no model in braces")
        return cls(
            view.inputs[0],
            "*",
            name,
            lambda models: view(*(models[ref] for ref in view.inputs)),
            view.inputs,
        )

    @property
    def test(self) -> str:
        return self.name

    @property
    def reads(self) -> frozenset[str]:
        return frozenset((self.model, *self.also_reads))

    def probes(self) -> list[ValueQuery]:
        return []

    def violations(self, models: Models) -> DataFrame:
        return self.query(models)


class AssertionsFailed(Exception):
    """Raised when one or more assertions in a suite have violations."""


def count_failures(models: Models, assertions: Sequence[Assertion]) -> DataFrame:
    """Return one row per assertion with its zero-based index (``number``) and failure count (``failures``)."""
    batched = {
        index: assertion
        for index, assertion in enumerate(assertions)
        if assertion.probes()
    }
    count_dfs = [
        assertion.violations(models).selectExpr(
            f"{index} AS number", "count(*) AS failures"
        )
        for index, assertion in enumerate(assertions)
        if index not in batched
    ]
    return union_all(
        [*count_dfs, _count_comparison_failures(models, batched)]
        if batched
        else count_dfs
    )


def run_assertions(models: Models, assertions: Sequence[Assertion]) -> DataFrame:
    """Return one row per assertion: ``model_name``, ``column_name``, ``test_name``, ``failures`` and ``passed``."""
    return count_failures(models, assertions).selectExpr(
        f"array({sql_string_literals(assertion.model for assertion in assertions)})[number] AS model_name",
        f"array({sql_string_literals(assertion.column for assertion in assertions)})[number] AS column_name",
        f"array({sql_string_literals(assertion.test for assertion in assertions)})[number] AS test_name",
        "failures",
        "failures = 0 AS passed",
    )


def require_passed(results: DataFrame) -> None:
    """Raise ``AssertionsFailed`` listing the failed assertions in ``results``, if there are any."""
    failed = sorted(results.filter("NOT passed").collect())
    if failed:
        raise AssertionsFailed(
            "; ".join(
                f"{row.test_name} on {row.model_name}.{row.column_name}: {row.failures}"
                for row in failed
            )
        )


def _count_comparison_failures(
    models: Models, assertions: Mapping[int, Assertion]
) -> DataFrame:
    # Assertions with the same last value query, such as a key's uniqueness and relationship tests, share a comparison.
    comparisons: dict[ValueQuery, list[ValueQuery]] = defaultdict(list)
    failure_exprs = []
    for index, assertion in assertions.items():
        queries = assertion.probes()
        sides = comparisons[queries[-1]]
        sides.extend(query for query in dict.fromkeys(queries) if query not in sides)
        failures_sql = assertion.failures.format(
            *(f"copies{sides.index(query)}" for query in queries)
        )
        comparison_id = list(comparisons).index(queries[-1])
        failure_exprs.append(
            f"{index}, coalesce(sum({failures_sql}) FILTER (WHERE comparison = {comparison_id}), 0)"
        )
    value_counts = _count_values(models, list(comparisons.values()))
    return value_counts.selectExpr(
        f"stack({len(failure_exprs)}, {', '.join(failure_exprs)}) AS (number, failures)"
    )


def _count_values(
    models: Models, comparisons: Sequence[Sequence[ValueQuery]]
) -> DataFrame:
    """Return one row per ``comparison`` and value, with its row count on each side: ``copies0``, ``copies1``, etc."""
    stack_rows_by_model = defaultdict(list)
    for comparison_id, queries in enumerate(comparisons):
        for side, query in enumerate(queries):
            stack_rows_by_model[query.model].append(
                f"{comparison_id}, {side}, ({query.condition}), string({query.value})"
            )
    values = union_all(
        models[model].selectExpr(
            f"stack({len(rows)}, {', '.join(rows)}) AS (comparison, side, bears, value)"
        )
        for model, rows in stack_rows_by_model.items()
    )
    count_exprs = (
        F.expr(f"count_if(side = {side}) AS copies{side}")
        for side in range(max(map(len, comparisons)))
    )
    return (
        pack(values.filter("bears"), "value")
        .groupBy("comparison", "value")
        .agg(*count_exprs)
    )


def _value_counts(models: Models, query: ValueQuery) -> DataFrame:
    return (
        models[query.model]
        .filter(query.condition)
        .groupBy(query.value)
        .agg(F.count("*").alias("row_count"))
    )
