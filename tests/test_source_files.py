"""Tests for raw CSV ingestion, using the csv module as a reference. The malformed files are synthetic."""

import random

import pyarrow.parquet as pq
import pytest

from supplymart.errors import RejectedRows
from supplymart.jobs import source_files, staging
from supplymart.queries import audit, geography
from supplymart.queries.staging import stage_source_csv
from supplymart.schemas import RAW_REGISTRY, SOURCE_HEADERS
from supplymart.sources.csv_files import MISSING_TOKENS, read_text_csv
from supplymart.sources.landing import list_csv_input
from supplymart.sources.source_files import read_source_files
from tests import plain_cleaner
from tests.building import add_file, make_df, make_landed_files, make_source_csv
from tests.comparing import assert_matches_sql, assert_rows, collect_sorted_rows


def reference_split_records(content):
    charset = plain_cleaner.detect_charset(content, ("utf-8", "cp1252", "latin1"))
    return plain_cleaner.split(content.removeprefix(b"\xef\xbb\xbf").decode(charset))


def reference_cells_by_record(data_dir, required_columns):
    """Map (file_id, record number) to cells by column name, in arrival order; records with too many fields map to None."""
    cells_by_record = {}
    files = pq.read_table(f"{data_dir}/landing_files.parquet").to_pylist()
    for file in sorted(files, key=lambda file: (file["landed_at"], file["file_id"])):
        header, *records = reference_split_records(file["file_bytes"]) or [[]]
        columns = [name.lower() for name in header]
        if file["file_name"].endswith(".csv") and set(required_columns) <= set(columns):
            for record_no, record in enumerate(records, 1):
                cells = {name: cell for name, cell in reversed([*zip(columns, record)])}
                non_null_cells = {
                    name: cell
                    for name, cell in cells.items()
                    if cell not in MISSING_TOKENS
                }
                cells_by_record[file["file_id"], record_no] = (
                    non_null_cells if len(record) <= len(columns) else None
                )
    return cells_by_record


def files_of(spark, **contents):
    return make_df(
        spark,
        "landing_files",
        make_landed_files(
            {f"{name}.csv": content for name, content in contents.items()}
        ),
    )


@pytest.mark.parametrize("block_bytes", [1, 7, 2**20])
def test_block_parsing_matches_whole_file_parsing_for_any_block_size(
    spark, tmp_path, block_bytes
):
    rng = random.Random(block_bytes)
    tokens = [
        b'"',
        b'"',
        b'""',
        b";",
        b"\n",
        b"\r\n",
        b"\r",
        b'\n"',
        b" ",
        b"ab",
        "ñ".encode(),
    ] * 6 + [b"\x80", b"\x81"]
    contents = {
        f"{n}.csv": b"a;b;c\n" + b"".join(rng.choices(tokens, k=n % 50))
        for n in range(150)
    }
    contents |= {"mark.csv": b'\xef\xbb\xbf"a";b;c\n\xef\xbb\xbfx'}
    contents |= {"empty.csv": b"", "late.csv": b"\n \n\n\n\n\n\n\na;b;c\n1"}
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)

    source = read_source_files(
        list_csv_input(spark, str(tmp_path)), block_bytes=block_bytes
    )
    records_by_file = {
        name: reference_split_records(content) for name, content in contents.items()
    }
    assert_rows(
        source.failures().select("file_name"),
        [(name,) for name, records in records_by_file.items() if not records],
    )
    assert_rows(
        source.cells(dict(zip("abc", "ABC")), [""]).select(
            "file_name", "record_no", "too_long", *"abc"
        ),
        [
            (
                name,
                record_no,
                len(record) > 3,
                *(cell or None for cell in [*record, "", ""][:3]),
            )
            for name, records in records_by_file.items()
            for record_no, record in enumerate((records or [])[1:], 1)
        ],
    )


def test_audit_includes_every_landed_record_with_raw_values(spark, awkward_dir):
    expected = reference_cells_by_record(
        awkward_dir, ("cantidades", "precio_unitario", "total")
    )
    rows_by_key = {
        row[:2]: row for row in audit.audit_source_files(spark, awkward_dir).collect()
    }
    assert rows_by_key.keys() == expected.keys()
    for record_key, row in rows_by_key.items():
        cells = expected[record_key] or {}
        assert row[3:10] == tuple(
            cells.get(SOURCE_HEADERS[name].lower()) for name in row.__fields__[3:10]
        )
        assert (
            (row.finding == "too_long")
            == (expected[record_key] is None)
            == (row.diferencia is None)
        )


def test_audit_reports_discrepancies_with_all_fields_and_lists_skipped_files(
    spark, tmp_path
):
    files_df = files_of(
        spark,
        a='Año;CANTIDADES;PRECIO_UNITARIO;TOTAL\n"€\n1";10;2;500\nx;10;2;21\nx;y;10;2;20\n'.encode(
            "cp1252"
        ),
        b=b"total;nota;cantidades;precio_unitario\nNA;n;1;2\n",
        cut=b'total\n"1',
        other=b"TOTAL\n1\n",
    )
    with pytest.raises(RejectedRows, match="cut.csv ends inside quotes"):
        source_files.audit_source_files(files_df, str(tmp_path / "strict"), strict=True)
    source_files.audit_source_files(
        files_df.limit(2), str(tmp_path / "lenient"), threshold=480
    )
    assert not (tmp_path / "lenient").exists()

    findings_df = source_files.audit_source_files(files_df, str(tmp_path))
    assert collect_sorted_rows(
        findings_df, "file_id", "record_no", "finding", "diferencia"
    ) == [
        (1, 1, "discrepancy", 480.0),
        (1, 2, "ok", 1.0),
        (1, 3, "too_long", None),
        (2, 1, "discrepancy", -2.0),
    ]
    discrepancies_df, skipped_files_df = (
        read_text_csv(spark, str(*tmp_path.glob(pattern)))
        for pattern in ("discrepancies-*", "unaudited_*")
    )
    assert collect_sorted_rows(
        discrepancies_df, "Año", "nota", "total", "diferencia"
    ) == [
        ("€\n1", None, "500", "480.0"),
        (None, "n", None, "-2.0"),
    ]
    assert collect_sorted_rows(skipped_files_df, "file_name", "failure") == [
        ("cut.csv", "ends inside quotes"),
        ("other.csv", "lacks the columns cantidades, precio_unitario"),
    ]


def test_staging_preserves_raw_text_and_quarantines_invalid_records(spark, warehouse):
    valid_record = {
        "lotes": " NA ",
        "producto": "NA",
        "fec_pedido": "1/2/2024",
        "anulados": " si ",
        "total": "1.005",
    }
    invalid_records = (
        {"cantidades": " 1"},
        {"fec_pedido": "9" * 51},
        {"anulados": '"NO\n"'},
        {"total": "1;2"},
    )
    files_df = files_of(
        spark,
        sound=make_source_csv(valid_record, {}, *invalid_records).encode("utf-8-sig"),
        windows=make_source_csv(valid_record).encode("cp1252"),
        other=b"N_PECOSA\n1\n",
    )
    with pytest.raises(RejectedRows):
        source_files.stage_source_files(warehouse, files_df, strict=True)
    assert not warehouse.staging(staging.DISPATCHES).exists()

    for _ in range(2):
        staged_df = (
            source_files.stage_source_files(warehouse, files_df)
            .read()
            .selectExpr("record_no", *valid_record, "n_cd")
        )
        assert [tuple(map(str, row)) for row in collect_sorted_rows(staged_df)] == [
            ("1", " NA ", "NA", "1/2/2024", "True", "1.01", "None"),
            ("2", *["None"] * 6),
        ]
    assert collect_sorted_rows(
        warehouse.quarantine(staging.DISPATCHES).read(), "record_no", "reason"
    ) == [
        (3, "cantidades does not fit its type"),
        (4, "fec_pedido exceeds 50 characters"),
        (5, "a cell holds a line break"),
        (6, "too many fields"),
    ]
    assert collect_sorted_rows(
        warehouse.report(source_files.UNLOADED_DISPATCH_FILES).read(),
        "file_name",
        "failure",
    ) == [
        ("other.csv", "has another header"),
        ("windows.csv", "is not utf-8 text"),
    ]


def test_staged_values_match_landed_source_files(spark, sample_dir):
    expected = reference_cells_by_record(sample_dir, ["n_pecosa"])
    rows = stage_source_csv(spark, sample_dir).collect()
    assert rows and all(
        row.n_cd == expected[row[:2]].get("n_cd")
        for row in rows
        if row.n_cd not in MISSING_TOKENS
    )


def test_enrichment_from_registry_files_matches_enrichment_from_registry_table(
    spark, awkward_dir, tmp_path
):
    records = {
        record_key: cells
        for record_key, cells in reference_cells_by_record(
            awkward_dir, ["cod_ue"]
        ).items()
        if cells is not None
    }
    add_file(
        tmp_path,
        "facility_registry",
        [cells | {"src_seq": n} for n, cells in enumerate(records.values())],
    )
    (tmp_path / "dim_ubicacion.parquet").symlink_to(
        f"{awkward_dir}/dim_ubicacion.parquet"
    )
    lineage_values = ", ".join(
        str((n, *record_key)) for n, record_key in enumerate(records)
    )
    sql = f"""
        SELECT id_ubicacion, tipo_match, file::BIGINT AS file_id, record::BIGINT AS source_record_no,
               departamento, provincia, distrito, latitud, longitud
        FROM ({geography.ENRICHED_LOCATIONS_SQL}) e
        LEFT JOIN ({geography.DESTINATION_MATCHES_SQL}) m USING (id_ubicacion)
        LEFT JOIN (VALUES {lineage_values}) o(registry_seq, file, record) USING (registry_seq)"""
    assert_matches_sql(
        geography.enrich_from_registry_files(spark, awkward_dir), sql, str(tmp_path)
    )


def test_empty_registry_or_strict_mode_failure_leaves_locations_unchanged(spark, mart):
    header = ";".join(RAW_REGISTRY).encode()
    version = mart.mart("dim_ubicacion").version()
    files_df = files_of(spark, long=header + b"\n100;;X;;;;;\n", cut=header + b'\n"100')
    with pytest.raises(RejectedRows, match="record 1 of long.csv"):
        source_files.enrich_from_registry_files(mart, files_df.limit(1), strict=True)
    enriched_df = source_files.enrich_from_registry_files(mart, files_df)
    assert collect_sorted_rows(
        enriched_df, "id_ubicacion", "departamento", "tipo_match"
    ) == [(0, None, None), (1, "TYPED", None)]
    assert mart.mart("dim_ubicacion").version() == version
    assert collect_sorted_rows(
        mart.quarantine(source_files.REGISTRY_RECORDS).read(), "record"
    ) == [("100;;X;;;;;",)]
    assert collect_sorted_rows(
        mart.report(source_files.UNREAD_REGISTRY_FILES).read(), "failure"
    ) == [("ends inside quotes",)]
