"""Table schemas for the feeds, the staging area and the data marts.

A schema maps column names to SQL types, in column order. `varchar(n)` is stored as a plain string; the load jobs and
the constraint report check its length limit, so oversized values are rejected rather than truncated.
"""

import re
from collections.abc import Iterable

TableSchema = dict[str, str]

_VARCHAR_PATTERN = re.compile(r"varchar\((\d+)\)")


def to_spark_type(sql_type: str) -> str:
    """Convert a declared SQL type to the Spark type used to store it."""
    return _VARCHAR_PATTERN.sub("string", sql_type)


def to_ddl(schema: TableSchema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(
        f"`{name}` {to_spark_type(sql_type)}" for name, sql_type in schema.items()
    )


def get_varchar_limits(schema: TableSchema) -> dict[str, int]:
    """Return the maximum length, in characters, of each varchar column."""
    return {
        name: int(match[1])
        for name, sql_type in schema.items()
        if (match := _VARCHAR_PATTERN.fullmatch(sql_type))
    }


def primary_key(schema: TableSchema) -> str:
    """Return a mart table's primary key, which is always its first column."""
    return next(iter(schema))


def get_position_columns(columns: Iterable[str]) -> list[str]:
    """Return the source position (lineage) columns present in `columns`."""
    return [name for name in columns if name in FEED_POSITION or name in FILE_POSITION]


def _string_columns(*names: str) -> TableSchema:
    return dict.fromkeys(names, "string")


# Source position (lineage) columns. Sorting by the *_ORDER columns gives arrival order.
FEED_POSITION: TableSchema = {"src_seq": "bigint", "drop_date": "date"}
FEED_ORDER = ("drop_date", "src_seq")
FILE_IDENTITY: TableSchema = {
    "file_id": "bigint",
    "file_name": "string",
    "landed_at": "timestamp_ntz",
}
FILE_POSITION: TableSchema = FILE_IDENTITY | {"record_no": "bigint"}
FILE_ORDER = ("landed_at", "file_id", "record_no")
REGISTRY_POSITION: TableSchema = {"src_seq": "bigint"}

STAGED_DISPATCH: TableSchema = {
    "disa_diresa": "varchar(255)",
    "codigo_destino": "varchar(50)",
    "punto_destino": "varchar(255)",
    "estrategias": "varchar(255)",
    "responsable": "varchar(255)",
    "anio_cd": "varchar(50)",
    "n_cd": "varchar(100)",
    "referencia_siga": "string",
    "fec_creacion_cd": "string",
    "referencia_cd": "varchar(255)",
    "fec_pedido": "string",
    "anio_pecosa": "varchar(50)",
    "mes_pecosa": "varchar(50)",
    "fec_emision_pecosa": "string",
    "n_pecosa": "varchar(100)",
    "n_cargo_pecosa": "varchar(100)",
    "fecha_cargo_pecosa": "string",
    "fec_salida_de_pecosa_y_producto_del_almacen": "string",
    "nombre_del_recepcionista": "varchar(255)",
    "fec_de_conciliacion": "string",
    "fec_anulacion_de_pecosa": "string",
    "anulados": "boolean",
    "codigo_siga": "varchar(50)",
    "codigo_sismed": "varchar(50)",
    "producto": "varchar(255)",
    "lotes": "varchar(100)",
    "fec_vencimiento": "string",
    "cantidades": "int",
    "precio_unitario": "decimal(14,6)",
    "total": "decimal(16,2)",
}
STANDARD_DISPATCH: TableSchema = _string_columns(*STAGED_DISPATCH) | {
    "anulados": "boolean"
}
EXIT_DATE = "fec_salida_de_pecosa_y_producto_del_almacen"

# The raw feed also has seven date fields that the warehouse never populates.
UNUSED_DISPATCH_FIELDS = (
    "fec_entrega_cargo",
    "fec_recepcion_tramite",
    "fec_salida_transportista",
    "fec_recepcion_almacen",
    "fec_llegada_transportista",
    "fec_llegada_central",
    "fec_llegada_destino",
)
RAW_DISPATCH: TableSchema = _string_columns(*STAGED_DISPATCH, *UNUSED_DISPATCH_FIELDS)

# Export headers match the column names, except for these five.
SOURCE_HEADERS = {name: name for name in STAGED_DISPATCH} | {
    "codigo_destino": "Codigo Destino",
    "anio_cd": "Año_CD",
    "anio_pecosa": "AñoPECOSA",
    "mes_pecosa": "MesPECOSA",
    "fec_emision_pecosa": "Fec_emisión_PECOSA",
}

RAW_REGISTRY: TableSchema = _string_columns(
    "cod_ue", "nombre", "departamento", "provincia", "distrito", "norte", "este"
)
STAGED_REGISTRY: TableSchema = {
    "cod_ue": "varchar(50)",
    "departamento": "varchar(100)",
    "provincia": "varchar(100)",
    "distrito": "varchar(100)",
    "latitud": "varchar(50)",
    "longitud": "varchar(50)",
}

VOUCHER: TableSchema = {
    "nro_pecosa": "string",
    "fecha_pecosa": "date",
    "anio_pecosa": "int",
    "fecha_creacion_registro": "date",
    **_string_columns("codigo_siga", "codigo_sismed", "descripcion_producto"),
    **_string_columns(
        "cod_ue", "departamento", "provincia", "distrito", "categoria_establecimiento"
    ),
    **_string_columns(
        "coordenada_norte", "coordenada_este", "ruc_proveedor", "nombre_proveedor"
    ),
    "es_refrigerado": "int",
    "estrategia": "string",
    "meta": "string",
    "cantidad_despachada": "int",
}

REQUEST: TableSchema = {
    **_string_columns(
        "estrategia",
        "meta",
        "codmef",
        "destino",
        "codigosismed",
        "codigosiga",
        "item",
        "cantidad",
        "nrocd",
    ),
    **_string_columns(
        "observacion",
        "referencia",
        "fechacreacion",
        "situacion",
        "pendiente",
        "nropecosa",
        "fechapecosa",
    ),
    **_string_columns("estadodespacho", "refrigerado"),
}

LANDING_FILE: TableSchema = FILE_IDENTITY | {"file_bytes": "binary"}
FILE_OUTCOME: TableSchema = FILE_IDENTITY | {
    **_string_columns("encoding", "status"),
    **dict.fromkeys(("rows_bad", "rows_dropped", "rows_written"), "bigint"),
    "failure": "string",
}

CALENDAR: TableSchema = {
    "id_tiempo": "bigint",
    "fecha": "date",
    "anio": "int",
    "mes_num": "int",
    "mes_nombre": "varchar(20)",
    "trimestre": "int",
    "dia_semana": "varchar(20)",
}
LOCATION: TableSchema = {
    "id_ubicacion": "bigint",
    "codigo_destino": "varchar(50)",
    "disa_diresa": "varchar(255)",
    "punto_destino": "varchar(255)",
    "departamento": "varchar(100)",
    "provincia": "varchar(100)",
    "distrito": "varchar(100)",
    "latitud": "decimal(12,8)",
    "longitud": "decimal(12,8)",
}
PRODUCT: TableSchema = {
    "id_producto": "bigint",
    "codigo_siga": "varchar(50)",
    "codigo_sismed": "varchar(50)",
    "descripcion": "varchar(255)",
}
STRATEGY: TableSchema = {
    "id_estrategia": "bigint",
    "estrategia": "varchar(150)",
    "meta": "varchar(50)",
}
DISPATCH_FACT: TableSchema = {
    "id_hecho": "bigint",
    "id_producto": "bigint",
    "id_ubicacion": "bigint",
    "id_estrategia": "bigint",
    "id_fecha_pedido": "bigint",
    "id_fecha_emision_pecosa": "bigint",
    "id_fecha_cargo_pecosa": "bigint",
    "id_fecha_salida_almacen": "bigint",
    "id_fecha_vencimiento": "bigint",
    "id_fecha_conciliacion": "bigint",
    "id_fecha_anulacion": "bigint",
    "nro_pecosa": "varchar(100)",
    "nro_cd": "varchar(100)",
    "nro_cargo_pecosa": "varchar(100)",
    "nro_lote": "varchar(100)",
    "responsable_coordinacion": "varchar(255)",
    "nombre_recepcionista_sistema": "varchar(255)",
    "anulado": "boolean",
    "cantidad_despachada": "int",
    "precio_unitario": "decimal(12,6)",
    "monto_total": "decimal(14,2)",
    "dias_vida_util_lote_emision": "int",
    "riesgo_sal": "decimal(5,2)",
}
STAR_SCHEMA: dict[str, TableSchema] = {
    "dim_tiempo": CALENDAR,
    "dim_ubicacion": LOCATION,
    "dim_producto": PRODUCT,
    "dim_estrategia": STRATEGY,
    "fact_distribucion": DISPATCH_FACT,
}

VOUCHER_FACT: TableSchema = {
    "id_tiempo": "bigint",
    "id_producto": "bigint",
    "id_ubicacion": "bigint",
    "id_proveedor": "bigint",
    "id_almacen": "bigint",
    "id_estrategia": "bigint",
    "nro_pecosa": "string",
    "cantidad_despachada": "int",
    "lead_time_dias": "int",
}
# Request facts retain the product code so the dimension lookup can be retried for late-arriving products.
REQUEST_FACT: TableSchema = (
    {"nro_solicitud": "string"}
    | VOUCHER_FACT
    | {"cantidad_despachada": "bigint", "codigo_siga": "string"}
)

RISK_RATE: TableSchema = {"feature": "string", "category": "string", "rate": "double"}
RISK_TREE: TableSchema = {
    "tree_id": "bigint",
    "nodes": "array<struct<feature: int, threshold: double, le_child: int, gt_child: int, p_late: double>>",
}

# Schemas of the tables in a data directory, by table name.
DATASET_LAYOUTS: dict[str, TableSchema] = {
    "dispatch_lines": FEED_POSITION | RAW_DISPATCH,
    "voucher_lines": FEED_POSITION | VOUCHER,
    "request_lines": FEED_POSITION | REQUEST,
    "facility_registry": REGISTRY_POSITION | RAW_REGISTRY,
    "landing_files": LANDING_FILE,
    "risk_rates": RISK_RATE,
    "risk_trees": RISK_TREE,
    **STAR_SCHEMA,
}
