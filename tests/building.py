"""Builders for small test inputs. All names, codes and amounts are synthetic."""

import os
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from supplymart.plans.calendar import build_calendar
from supplymart.schemas import DATASET_LAYOUTS, SOURCE_HEADERS, to_ddl
from supplymart.sources.star import StarSchema

FEBRUARY = date(2024, 2, 1)
MARCH = date(2024, 3, 1)
APRIL = date(2024, 4, 1)

ORPHAN_ID = 500_000

_FACT_DEFAULTS = {
    "id_producto": 1,
    "id_ubicacion": 1,
    "id_estrategia": 1,
    "nro_pecosa": "OLD",
    "nro_lote": "L1",
}
SMALL_MART = {
    "dim_ubicacion": [
        {"id_ubicacion": 0},
        {"id_ubicacion": 1, "codigo_destino": "100", "departamento": "TYPED"},
    ],
    "dim_producto": [{"id_producto": 0}, {"id_producto": 1, "codigo_siga": "007"}],
    "dim_estrategia": [
        {"id_estrategia": 0},
        {"id_estrategia": 1, "estrategia": "VACUNAS", "meta": "01"},
    ],
    "fact_distribucion": [
        _FACT_DEFAULTS
        | {"id_hecho": 1, "cantidad_despachada": 1, "riesgo_sal": Decimal("0.99")},
        _FACT_DEFAULTS | {"id_hecho": 2, "cantidad_despachada": 1},
        _FACT_DEFAULTS | {"id_hecho": 3, "cantidad_despachada": 500, "nro_lote": None},
        _FACT_DEFAULTS | {"id_hecho": 4, "nro_pecosa": None, "id_ubicacion": ORPHAN_ID},
    ],
}


def _to_arrow_table(schema: StructType, rows: list) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    """Create a DataFrame from tuples or dicts (missing keys become null). `schema` is DDL or a dataset table name."""
    spark_schema = StructType.fromDDL(
        to_ddl(DATASET_LAYOUTS[schema]) if schema in DATASET_LAYOUTS else schema
    )
    return spark.createDataFrame(_to_arrow_table(spark_schema, rows), spark_schema)


def make_star_schema(
    spark: SparkSession, *facts: dict, **dimensions: list
) -> StarSchema:
    """Build a star schema for 2024. By default, facts are active, issued on 1 January and have valid dimension keys."""
    defaults = {
        "id_producto": 1,
        "id_ubicacion": 1,
        "id_estrategia": 1,
        "id_fecha_emision_pecosa": 20240101,
    }
    fact_rows = [
        defaults | {"id_hecho": n, "anulado": False} | fact
        for n, fact in enumerate(facts)
    ]
    rows_by_table = SMALL_MART | dimensions | {"fact_distribucion": fact_rows}
    tables = {name: make_df(spark, name, rows) for name, rows in rows_by_table.items()}
    date_bounds_df = make_df(
        spark, "day date", [(date(2024, 1, 1),), (date(2024, 12, 31),)]
    )
    return StarSchema(
        (tables | {"dim_tiempo": build_calendar(date_bounds_df, "day")}).get
    )


def add_file(data_dir: Path, table_name: str, rows: list) -> None:
    """Append rows to a table in `data_dir` as a new Parquet part file."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(
        _to_arrow_table(StructType.fromDDL(to_ddl(DATASET_LAYOUTS[table_name])), rows),
        part_path,
    )


def make_dispatch_line(
    src_seq: int, drop_date: date = FEBRUARY, **overrides: str | None
) -> dict:
    """Build a valid raw dispatch line and apply the given field overrides."""
    defaults = {
        "codigo_destino": "100",
        "punto_destino": "HOSPITAL ZULTAVO",
        "estrategias": "VACUNAS",
        "fec_emision_pecosa": "10/01/2024",
        "n_pecosa": f"V{src_seq}",
        "anulados": "NO",
        "codigo_siga": "007",
        "producto": "GASA",
        "lotes": "L1",
        "cantidades": "10",
        "precio_unitario": "2",
        "total": "20",
    }
    return {"src_seq": src_seq, "drop_date": drop_date} | defaults | overrides


def make_source_csv(*lines: dict) -> str:
    """Build CSV text in the source system's 30-field layout, without quoting or escaping values."""
    records = [
        SOURCE_HEADERS.values(),
        *([line.get(name) or "" for name in SOURCE_HEADERS] for line in lines),
    ]
    return "".join(";".join(record) + "\r\n" for record in records)


def backdate(path: Path, days: int) -> None:
    """Move a file's modification time back by the given number of days."""
    mtime = path.stat().st_mtime - timedelta(days).total_seconds()
    os.utime(path, (mtime, mtime))


def make_landed_files(contents: dict[str, bytes], first_id: int = 1) -> list[dict]:
    """Build `landing_files` rows with timestamps one minute apart, in the given order."""
    start = datetime(2025, 1, 1)
    return [
        {
            "file_id": file_id,
            "file_name": name,
            "landed_at": start + timedelta(minutes=file_id),
            "file_bytes": content,
        }
        for file_id, (name, content) in enumerate(contents.items(), start=first_id)
    ]


def make_decision_stump(
    feature: int, threshold: float, left_probability: float, right_probability: float
) -> list[dict]:
    """Build the nodes of a decision tree with a single split."""
    root = {"feature": feature, "threshold": threshold, "le_child": 1, "gt_child": 2}
    return [root, {"p_late": left_probability}, {"p_late": right_probability}]
