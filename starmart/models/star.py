"""The model registry, and access to the models over an extract or a warehouse."""

from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from datetime import date, datetime
from inspect import getfullargspec

from pyspark.sql import DataFrame, SparkSession

from starmart.clock import DEFAULT_AS_OF, fixed_clock
from starmart.models import marts, staging
from starmart.runtime import run_concurrently
from starmart.sources import extracts
from starmart.sources.feeds import FEEDS
from starmart.sources.files import HadoopFileSystem
from starmart.sources.tables import PartitionedTable
from starmart.sources.warehouse import Warehouse

LANDING_TABLES = {feed.landing_name: feed for feed in FEEDS}


@dataclass(frozen=True)
class Model:
    """A model definition. ``build`` takes the ``inputs``: landing tables or other models. Only ``dim_date`` has none.

    ``inlines`` lists the views whose logic the model reimplements instead of reading them. Their assertions must
    still pass before it is built.
    """

    name: str
    layer: str
    inputs: tuple[str, ...]
    build: Callable[..., DataFrame]
    inlines: tuple[str, ...] = ()

    @property
    def materialized(self) -> str:
        return "view" if isinstance(self.build, staging.View) else "table"

    @property
    def upstream(self) -> frozenset[str]:
        """All models and landing tables that this model depends on, directly or transitively."""
        parents = frozenset(self.inputs + self.inlines)
        return parents.union(
            *(MODELS[name].upstream for name in parents if name in MODELS)
        )


def _view_model(name: str, view: staging.View, layer: str = "staging") -> Model:
    return Model(name, layer, view.inputs, view)


def _mart_model(
    build: Callable[..., DataFrame], inlines: tuple[str, ...] = ()
) -> Model:
    """Define a mart named after its build function, with the function's positional parameter names as inputs."""
    return Model(
        build.__name__, "marts", tuple(getfullargspec(build).args), build, inlines
    )


# Models depend only on earlier stages, so the models within a stage can be built concurrently.
BUILD_STAGES = (
    (
        _view_model("stg_customers", staging.stg_customers),
        _view_model("stg_sellers", staging.stg_sellers),
        _view_model("stg_products", staging.stg_products),
        _view_model("stg_orders", staging.stg_orders),
        _view_model("stg_order_items", staging.stg_order_items),
        _view_model("stg_order_payments", staging.stg_order_payments),
        _view_model("stg_order_reviews", staging.stg_order_reviews),
    ),
    (
        _view_model(
            "int_order_items_enriched", staging.int_order_items_enriched, "intermediate"
        ),
        Model("dim_date", "marts", (), marts.dim_date),
        _mart_model(marts.dim_customers),
        _mart_model(marts.dim_sellers),
        _mart_model(marts.dim_products),
    ),
    (
        _mart_model(marts.fact_orders, inlines=("int_order_items_enriched",)),
        _mart_model(marts.fact_order_items, inlines=("int_order_items_enriched",)),
        _mart_model(marts.fact_payments),
        _mart_model(marts.fact_reviews),
    ),
)
MODELS = {model.name: model for stage in BUILD_STAGES for model in stage}
MARTS = tuple(name for name, model in MODELS.items() if model.materialized == "table")
FACTS = tuple(name for name in MARTS if name.startswith("fact_"))


class Star:
    """The star schema's landing tables and models as DataFrames: ``star["raw_orders"]``, ``star["fact_orders"]``.

    ``read`` returns the stored table for a name, or None if the model should be computed from its inputs. Computed
    models are lazy, so a query evaluates only the columns and joins that it uses.
    """

    def __init__(
        self, spark: SparkSession, today: date, read: Callable[[str], DataFrame | None]
    ):
        self.spark = spark
        self.today = today
        self._read = read
        self._frames: dict[str, DataFrame] = {}

    @classmethod
    def open(
        cls, spark: SparkSession, path: str, as_of: datetime = DEFAULT_AS_OF
    ) -> "Star":
        """The star of the warehouse at ``folder``, or else the one computed from the extract there."""
        if HadoopFileSystem(spark, path).exists(f"{path}/raw"):
            return cls.stored_in(Warehouse(spark, path, fixed_clock(as_of)))

        def read(name: str) -> DataFrame | None:
            return None if name in MODELS else extracts.read_table(spark, path, name)

        return cls(spark, as_of.date(), read)

    @classmethod
    def stored_in(cls, warehouse: Warehouse) -> "Star":
        """Read a warehouse's landing tables, audit log and marts from storage, bypassing the catalog.

        Views, and any marts that have not been built yet, are computed from those tables.
        """

        def read(name: str) -> DataFrame | None:
            if name in LANDING_TABLES:
                return warehouse.landing_table(LANDING_TABLES[name]).read()
            if name not in MODELS:
                return warehouse.table("meta", name, extracts.SCHEMAS[name]).read()
            mart = warehouse.stored_table("marts", name)
            return mart.read().drop(marts.MONTH_COLUMN) if mart.exists() else None

        return cls(warehouse.spark, warehouse.clock().date(), read)

    @classmethod
    def published_in(cls, warehouse: Warehouse) -> "Star":
        """Read a warehouse's tables and views through the catalog, as SQL users see them."""
        spark = warehouse.spark
        return cls(
            spark,
            warehouse.clock().date(),
            lambda name: spark.table(catalog_name(warehouse, name)),
        )

    def rebuilt_from(self, overrides: Mapping[str, DataFrame]) -> "Star":
        """Return a ``Star`` recomputed from this one's landing tables, with ``overrides`` replacing tables by name."""

        def read(name: str) -> DataFrame | None:
            return (
                self[name]
                if name in LANDING_TABLES and name not in overrides
                else overrides.get(name)
            )

        return Star(self.spark, self.today, read)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            df = self._read(name)
            self._frames[name] = self.compute(MODELS[name]) if df is None else df
        return self._frames[name]

    def compute(self, model: Model, **shared_inputs: DataFrame) -> DataFrame:
        """Build the model's DataFrame, resolving its inputs from this ``Star``."""
        if not model.inputs:
            return model.build(self.spark, self.today)
        return model.build(*(self[name] for name in model.inputs), **shared_inputs)


def catalog_name(warehouse: Warehouse, name: str) -> str:
    """Return the qualified name of a landing table or model. A model's namespace is its layer."""
    if name in LANDING_TABLES:
        return warehouse.name_of("raw", LANDING_TABLES[name].name)
    return warehouse.name_of(MODELS[name].layer, name)


def publish_build_stage(warehouse: Warehouse, models: Sequence[Model]) -> None:
    """Publish one stage's models concurrently. Fact tables share a single key lookup and shuffle of the orders."""
    with ExitStack() as stack:
        shared_inputs = {}
        if any(model.name in FACTS for model in models):
            star = Star.published_in(warehouse)
            orders = stack.enter_context(
                marts.shared_keyed_orders(star["stg_orders"], star["dim_customers"])
            )
            shared_inputs = dict.fromkeys(FACTS, {"keyed": orders})
        run_concurrently(
            warehouse.spark,
            lambda model: publish(
                warehouse, model, **shared_inputs.get(model.name, {})
            ),
            models,
        )


def publish(warehouse: Warehouse, model: Model, **shared_inputs: DataFrame) -> None:
    """Publish a model whose inputs are in the catalog, replacing its existing view or table."""
    if isinstance(model.build, staging.View):
        inputs = {name: catalog_name(warehouse, name) for name in model.inputs}
        warehouse.publish_view(
            model.layer, model.name, model.build.query.format(**inputs)
        )
    elif model.inputs:
        write_mart(
            warehouse,
            model.name,
            Star.published_in(warehouse).compute(model, **shared_inputs),
        )
    else:
        calendar = model.build(
            warehouse.spark,
            warehouse.clock().date(),
            warehouse.settings().calendar_start,
        )
        write_mart(warehouse, model.name, calendar)


def write_mart(warehouse: Warehouse, name: str, df: DataFrame) -> None:
    """Replace a mart's rows. A fact is stored by month if it already is, or if the warehouse asks for that."""
    table = warehouse.stored_table("marts", name)
    if isinstance(table, PartitionedTable) or (
        warehouse.facts_by_month and name in FACTS
    ):
        write_partitioned_by_month(warehouse, name, df)
    else:
        table.replace(df)


def write_partitioned_by_month(
    warehouse: Warehouse, fact_name: str, df: DataFrame
) -> PartitionedTable:
    """Overwrite a fact table, partitioned by purchase month."""
    table = warehouse.partitioned_table("marts", fact_name, marts.MONTH_COLUMN)
    table.replace(marts.with_purchase_month(df))
    return table
