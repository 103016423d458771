"""Build an edge-case dataset with random nulls, unusual values, duplicates, and hot keys covering a third of the rows.

All edge-case values and malformed files here are synthetic.
"""

import random
from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from supplymart.schemas import DATASET_LAYOUTS, EXIT_DATE
from tests.building import make_landed_files

_NUMBERS = [
    "+5",
    "-0",
    "007",
    ".5",
    "5.",
    "1e3",
    "1E-7",
    "1d",
    "0x10",
    "Infinity",
    "1e999",
    "٣",
    "1 2",
    "\u20035\u3000",
]
_DATES = [
    "29/2/2024",
    "29/02/2023",
    "1/1/1900",
    "2024-1-5",
    "2024-02-30",
    "001/02/2024",
    "\u202f5/3/2024\r\n",
    "1/1/24",
]
_NAMES = [
    "",
    "de la",
    "P.S. Zul-Tagüe",
    "de\u0301 x",
    "CLÍNICA\xa0ÑANDÚ",
    "c\ns. x_de",
    "tavo",
    "zul" * 400,
    "a b c",
]
EDGE_CASE_VALUES = {
    "dispatch_lines": {
        "drop_date": [date(2024, 2, 1), date(2025, 3, 1)],
        "cantidades": [*_NUMBERS, "2147483647", "2147483648", "-2147483648"],
        "precio_unitario": [
            *_NUMBERS,
            "0.0000005",
            "-0.0000005",
            "999999.9999995",
            "99999999.9999995",
        ],
        "total": [*_NUMBERS, "0.005", "999999999999.995", "99999999999999.99"],
        "fec_emision_pecosa": _DATES,
        EXIT_DATE: _DATES,
        "anulados": ["SÍ", "sí", "tRuE", "fAlSe", "1", "si no"],
        "lotes": ["ñ" * 100, "ñ" * 101, " " + "x" * 100, "NA", "null", 'a";"b\\', "#1"],
        "estrategias": ["NUEVA", "nueva", "x" * 200],
        "punto_destino": _NAMES,
    },
    "request_lines": {
        "cantidad": [*_NUMBERS, "3000000000", "9" * 19],
        "fechacreacion": _DATES,
        "nrocd": ["", "1_2"],
    },
    "voucher_lines": {
        "meta": ["", " "],
        "es_refrigerado": [2, -1],
        "cantidad_despachada": [-5, 2**31 - 1, -(2**31)],
    },
    "facility_registry": {
        "nombre": _NAMES,
        "norte": ["1e1", "-0,000000005", "9999.999999995", "90", "1,2,3"],
    },
    "dim_ubicacion": {"punto_destino": _NAMES, "departamento": ["", "x" * 101]},
    "fact_distribucion": {
        "id_fecha_salida_almacen": [-1, 0, 20210101, 20271231],
        "cantidad_despachada": [0, -1, 2**31 - 1],
        "monto_total": [Decimal("-0.01"), Decimal("999999999999.99")],
        "precio_unitario": [Decimal(0), Decimal("999999.999999"), Decimal("0.000001")],
        "riesgo_sal": [
            Decimal(score)
            for score in ("0.39", "0.40", "0.69", "0.70", "-1.00", "999.99")
        ],
    },
}
SKEWED_COLUMNS = {
    "dispatch_lines": ("n_pecosa", "codigo_siga", "lotes", "codigo_destino"),
    "voucher_lines": ("nro_pecosa", "codigo_siga"),
    "request_lines": ("nrocd", "codmef", "codigosiga", "nropecosa"),
    "facility_registry": ("nombre",),
    "fact_distribucion": ("id_ubicacion", "id_producto", "nro_pecosa", "nro_lote"),
}
EDGE_CASE_FILES = {
    "cd1 odd.csv": b'a;"b;\r\nb";c\r"x""y"z"q;a"b;""\n\n   \n\t\n"NA"; NA;"N"A\n;;\n ;\xa0;\t\n ; \n;;;\n1;2;3;"4;5"',
    "strict.csv": b"a;b\n1;2\n1;2;\n",
    "cut.csv": b'a;b\n1;2;3\n1;"2""\n',
    "header only.csv": b"a;b",
    "blank.csv": b"\r\n \n",
    "_hidden.csv": b"a\n\x80\x93x\x94\n",
    "latin.csv": b"a\n\x81\x80x\x85\n",
    "../outside/escape.csv": b"a\n1\n",
    "upper.CSV": b"a\n1\n",
    "invalid utf8.txt": b"\xef\xbb\xbf\xed\xa0\x80",
    "emoji.txt": "a😀".encode(),
    "mixed.csv": '\ufeff"TOTAL";n_pecosa;AÑOPECOSA;N_PECOSA;Lotes\n1.005;F1;2024;F0; NA\n;; \nx;F2\n5\n'.encode(),
}

_COMPLETE_TABLES = ("dim_tiempo", "risk_trees", "landing_files")
_FEEDS_WITH_DUPLICATES = ("voucher_lines", "request_lines")
_NON_NULL_COLUMNS = ("drop_date", "category")


def write_edge_case_copy(source: Path, target: Path) -> None:
    """Copy the dataset with edge cases injected, shuffling each table's rows into two Parquet files."""
    rng = random.Random(20)
    tables = {
        name: pq.read_table(source / f"{name}.parquet") for name in DATASET_LAYOUTS
    }
    rows = {name: table.to_pylist() for name, table in tables.items()}
    # Rows sharing a src_seq must stay identical, so deduplicate first and add duplicates back after injection.
    for name in _FEEDS_WITH_DUPLICATES:
        rows[name] = list({row["src_seq"]: row for row in rows[name]}.values())
    for name in DATASET_LAYOUTS:
        if name not in _COMPLETE_TABLES:
            _inject_edge_cases(name, rows[name], rng)
    for name in _FEEDS_WITH_DUPLICATES:
        rows[name] += rng.choices(rows[name], k=200)
    rows["landing_files"] += make_landed_files(
        EDGE_CASE_FILES, first_id=1000
    ) + make_landed_files({"latin.csv": b"same\nname\n"}, first_id=2000)

    for name, table in tables.items():
        rng.shuffle(rows[name])
        (target / f"{name}.parquet").mkdir()
        for part in (0, 1):
            part_table = pa.Table.from_pylist(rows[name][part::2], table.schema)
            pq.write_table(
                part_table, target / f"{name}.parquet" / f"part-{part}.parquet"
            )


def _inject_edge_cases(table_name: str, rows: list[dict], rng: random.Random) -> None:
    nullable_columns = [
        column for column in list(rows[0])[1:] if column not in _NON_NULL_COLUMNS
    ]
    hot_key_values = {
        column: rows[0][column] for column in SKEWED_COLUMNS.get(table_name, ())
    }
    for row in rows:
        if rng.random() < 1 / 3:
            row.update(hot_key_values)
        for column, values in EDGE_CASE_VALUES.get(table_name, {}).items():
            if rng.random() < 0.03:
                row[column] = rng.choice(values)
        row.update({column: None for column in nullable_columns if rng.random() < 0.02})
