"""Derived tables and views that build on each other, with declarative column-level data quality checks."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from string import Formatter
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.functions.columns import all_not_null
from tripmill.operators.combine import union_all
from tripmill.quality.checks import CHECKS, check_column
from tripmill.schema import TRIP_KEY
from tripmill.sinks.catalog import Catalog
from tripmill.sources.literals import create_literal_df

ALL_TRIPS = "all_trips"
VENDOR_TRIPS = "vendor_trips"

_CHECK_RESULT_SCHEMA = (
    "model string, column_name string, check_name string, model_kind string, "
    "model_rows bigint, failures bigint, passed boolean"
)


@dataclass(frozen=True)
class Model:
    """A named query, materialized as a table or created as a view, with the ``CHECKS`` to run on each column.

    ``definition`` is a ``SELECT`` in which ``{name}`` references a table or upstream model in the same database;
    escape literal braces by doubling them. A table may also be defined by a function that takes the catalog and
    returns a DataFrame.
    """

    name: str
    definition: str | Callable[[Catalog], DataFrame]
    kind: Literal["table", "view"] = "view"
    checks: Mapping[str, Sequence[str]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.kind not in ("table", "view"):
            raise ValueError(
                f"{self.name} must be a table or a view, not {self.kind!r}"
            )
        if self.kind == "view" and callable(self.definition):
            raise ValueError(
                f"the catalog keeps a view as SQL, so {self.name} cannot be defined by a function"
            )
        if unknown_checks := {
            name for names in self.checks.values() for name in names
        }.difference(CHECKS):
            raise ValueError(
                f"{self.name} has unknown checks: {', '.join(sorted(unknown_checks))}"
            )


def build_models(catalog: Catalog, models: Sequence[Model]) -> None:
    """Create or replace the models in the given order, whether each was previously a table or a view."""
    for model in models:
        if callable(model.definition):
            catalog.replace(model.name, model.definition(catalog))
            continue
        qualified_names = {
            name: catalog.name(name)
            for _, name, _, _ in Formatter().parse(model.definition)
            if name
        }
        query = model.definition.format_map(qualified_names)
        if model.kind == "table":
            catalog.replace(model.name, catalog.spark.sql(query))
        else:
            catalog.create_view(model.name, query)


def check_models(catalog: Catalog, models: Sequence[Model]) -> DataFrame:
    """Return one result row per built model, column and declared check. Failed checks don't raise or modify data."""
    results = [create_literal_df(catalog.spark, [], _CHECK_RESULT_SCHEMA)]
    for model in models:
        labels = {
            "model": F.lit(model.name),
            "model_kind": F.lit(catalog.kind(model.name)),
        }
        for column_name, checks in model.checks.items():
            result_df = check_column(catalog.read(model.name), column_name, checks)
            results.append(
                result_df.withColumns({**labels, "column_name": F.lit(column_name)})
            )
    return union_all(results)


def trip_id() -> Column:
    """Concatenate the service and trip key into an ID, avoiding hash collisions. Null if any part is null."""
    key_columns = ["service", *TRIP_KEY]
    return F.when(all_not_null(*key_columns), F.concat_ws("|", *key_columns))


def trip_models(all_trips: DataFrame, vendor_id: int) -> list[Model]:
    """Define a table of all trips with IDs and a single-vendor view of it, both checked for unique, non-null IDs."""
    return [
        Model(
            ALL_TRIPS,
            lambda _: all_trips.select(trip_id().alias("id"), "*"),
            "table",
            {"id": CHECKS},
        ),
        Model(
            VENDOR_TRIPS,
            f"SELECT * FROM {{{ALL_TRIPS}}} WHERE vendorid = {vendor_id:d}",
            checks={"id": CHECKS},
        ),
    ]


# Revenue per pickup zone, built in stages so the checks show where the zone join drops or duplicates trips.
ZONE_MODELS = (
    Model(
        "staged_trips",
        """SELECT row_id, pulocationid, nanvl(total_amount, NULL) AS total_amount FROM {yellow_trips}
           UNION ALL
           SELECT row_id, pulocationid, nanvl(total_amount, NULL) AS total_amount FROM {green_trips}""",
        checks={"pulocationid": ["not_null"], "total_amount": ["not_null"]},
    ),
    Model(
        "zone_list", "SELECT DISTINCT * FROM {zones}", "table", {"locationid": CHECKS}
    ),
    Model(
        "zoned_trips",
        "SELECT * FROM {staged_trips} JOIN {zone_list} ON locationid = pulocationid",
        "table",
        {"row_id": CHECKS},
    ),
    Model(
        "zone_totals",
        """SELECT pulocationid, zone_name, round(sum(total_amount), 2) AS total_amount
           FROM {zoned_trips} GROUP BY pulocationid, zone_name""",
        checks={"zone_name": CHECKS, "pulocationid": ["unique"]},
    ),
)
