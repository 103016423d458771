"""Warehouse table creation and initialization."""

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplymart import schemas
from supplymart.plans.dispatch_mart import UNKNOWN_MEMBER
from supplymart.sources.dataset import Dataset
from supplymart.sources.literals import create_literal_df
from supplymart.sources.warehouse import Warehouse

TABLES = {
    "staging": {
        "stg_despachos": schemas.STAGED_DISPATCH,
        "stg_registro": schemas.STAGED_REGISTRY,
    },
    "datamart": schemas.STAR_SCHEMA,
}
_LABEL_COLUMNS = {
    "dim_ubicacion": "punto_destino",
    "dim_producto": "descripcion",
    "dim_estrategia": "estrategia",
}


def deploy(warehouse: Warehouse) -> None:
    """Recreate the staging tables and create any missing mart tables. Existing mart data is never modified."""
    for name, schema in TABLES["staging"].items():
        warehouse.staging(name).recreate(schema)
    for name, schema in TABLES["datamart"].items():
        warehouse.mart(name).create(schema)


def attach_star(warehouse: Warehouse, dataset: Dataset) -> None:
    """Initialize empty mart tables from a dataset. Its files are referenced in place and never modified."""
    for name in schemas.STAR_SCHEMA:
        table = warehouse.mart(name)
        if not table.has_files():
            table.adopt([dataset.path(name)], dataset.read(name).schema)


def seed_unknown_members(warehouse: Warehouse) -> None:
    """Seed each empty dimension with the unknown member, which facts reference when a dimension lookup fails."""
    for name, label_column in _LABEL_COLUMNS.items():
        table = warehouse.mart(name)
        key_column = schemas.primary_key(schemas.STAR_SCHEMA[name])
        if not table.has_files():
            unknown_row = UNKNOWN_MEMBER, "DESCONOCIDO"
            table.append(
                create_literal_df(
                    warehouse.spark,
                    [unknown_row],
                    f"{key_column} bigint, {label_column} string",
                )
            )


def describe(warehouse: Warehouse) -> DataFrame:
    """Return the namespace, table_name and current column_count and row_count of each deployed table."""

    def describe_table(namespace: str, name: str) -> DataFrame:
        df = warehouse.table(namespace, name).read()
        return df.select(
            F.lit(namespace).alias("namespace"),
            F.lit(name).alias("table_name"),
            F.lit(
                len(df.columns) - len(schemas.get_position_columns(df.columns))
            ).alias("column_count"),
            F.count("*").alias("row_count"),
        )

    return functools.reduce(
        DataFrame.union,
        (describe_table(ns, name) for ns in TABLES for name in TABLES[ns]),
    )
