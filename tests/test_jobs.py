"""Tests for the staging, report, voucher load and request load jobs."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from supplymart.errors import ConstraintViolation, JobError, MissingInput, RejectedRows
from supplymart.jobs import enrichment, reports, requests, staging, vouchers
from supplymart.jobs.deploy import deploy, describe
from supplymart.plans import audit
from supplymart.plans.dispatches import standardize
from supplymart.plans.vouchers import DIMENSIONS
from supplymart.sources.csv_files import read_text_csv
from supplymart.sources.feeds import read_feed, read_registry
from tests.building import APRIL, FEBRUARY, MARCH, make_dispatch_line, make_df
from tests.comparing import assert_rows, collect_sorted_rows


def test_redeploy_resets_staging_and_preserves_mart(spark, mart):
    staging.stage_dispatches(
        mart, standardize(make_df(spark, "dispatch_lines", [make_dispatch_line(1)]))
    )
    deploy(mart)
    counts = dict(collect_sorted_rows(describe(mart), "table_name", "row_count"))
    assert (
        counts["stg_despachos"],
        counts["dim_tiempo"],
        counts["fact_distribucion"],
    ) == (0, 0, 4)


def test_staging_overwrites_table_unless_strict_validation_fails(spark, warehouse):
    def stage(lines, strict):
        return staging.stage_dispatches(
            warehouse, standardize(make_df(spark, "dispatch_lines", lines)), strict
        )

    table = stage([make_dispatch_line(1)], strict=True)
    invalid_batch = [
        make_dispatch_line(2),
        make_dispatch_line(3, total="1,5", lotes="x" * 101),
    ]
    with pytest.raises(
        RejectedRows, match="total does not fit its type; lotes exceeds 100 characters"
    ):
        stage(invalid_batch, strict=True)
    assert collect_sorted_rows(table.read(), "src_seq") == [(1,)]

    stage(invalid_batch, strict=False)
    assert collect_sorted_rows(table.read(), "src_seq") == [(2,)]
    [rejected_row] = warehouse.quarantine(staging.DISPATCHES).read().collect()
    assert rejected_row.src_seq == 3 and '"total":"1,5"' in rejected_row.record


def test_strict_registry_load_fails_on_invalid_rows(spark, warehouse):
    with pytest.raises(RejectedRows, match="cod_ue"):
        staging.stage_registry(
            warehouse,
            make_df(spark, "facility_registry", [{"src_seq": 1, "cod_ue": "9" * 51}]),
            True,
        )
    assert not warehouse.staging(staging.REGISTRY).exists()


def test_audit_handles_csv_with_uppercase_headers(spark, tmp_path):
    lines = [
        "edge;10;2;21",
        "none;10;2;",
        "tie;5000;0.165643;827.16",
        "unreadable;abc;2;.5",
    ]
    source_path = tmp_path / "lines.csv"
    report_dir = tmp_path / "reports"
    source_path.write_text("\n".join(["Nota;CANTIDADES;PRECIO_UNITARIO;total", *lines]))

    assert (
        reports.audit_totals(
            read_feed(spark, str(source_path)), str(report_dir), threshold=20
        ).count()
        == 0
    )
    assert not report_dir.exists()

    reports.audit_totals(read_feed(spark, str(source_path)), str(report_dir))
    [report_path] = report_dir.iterdir()
    assert_rows(
        read_text_csv(spark, str(report_path)),
        [
            ("none", "10", "2", None, "20.0", "-20.0"),
            ("tie", "5000", "0.165643", "827.16", "828.22", "-1.06"),
        ],
    )


def test_audit_summary_handles_empty_input(spark):
    assert_rows(
        audit.summarize_discrepancies(make_df(spark, "dispatch_lines", [])),
        [(0, 0, 0.0, None, None)],
    )


def test_missing_files_raise_missing_input(spark, tmp_path):
    with pytest.raises(MissingInput, match="absent.csv"):
        read_feed(spark, str(tmp_path / "absent.csv"))
    with pytest.raises(MissingInput, match="facility registry"):
        read_registry(spark, str(tmp_path / "absent.csv"))


def test_enrichment_counts_outcomes_and_skips_placeholders(mart, registry):
    for _ in range(2):
        assert enrichment.enrich_locations(mart, registry) == {
            "codigo": 1,
            "nombre": 0,
            "externo": 0,
        }
        locations = collect_sorted_rows(
            mart.star().locations, "id_ubicacion", "departamento", "latitud", "longitud"
        )
        assert locations == [(0, None, None, None), (1, "COSTA", -1.5, None)]


def test_constraint_violation_blocks_write(mart):
    facts_df = mart.star().facts
    with pytest.raises(
        ConstraintViolation,
        match="row 4 of fact_distribucion breaks the foreign_key rule",
    ):
        reports.replace_if_valid(
            mart, "fact_distribucion", facts_df.filter("id_hecho > 2")
        )
    assert mart.star().facts.count() == 4
    reports.replace_if_valid(mart, "fact_distribucion", facts_df.filter("id_hecho < 4"))
    assert mart.star().facts.count() == 3


def make_voucher_line(
    src_seq, drop_date, voucher_number, product_code, units, **overrides
):
    line = {
        "nro_pecosa": voucher_number,
        "codigo_siga": product_code,
        "cantidad_despachada": units,
    }
    dates = {
        "fecha_creacion_registro": date(2024, 1, 5),
        "fecha_pecosa": date(2024, 1, 3),
    }
    return {"src_seq": src_seq, "drop_date": drop_date} | line | dates | overrides


VOUCHERS = [
    make_voucher_line(
        9, FEBRUARY, "V1", "a", 10, ruc_proveedor="2", estrategia="E", meta="1"
    ),
    make_voucher_line(2, FEBRUARY, "V1", None, 20, estrategia="E"),
    make_voucher_line(3, FEBRUARY, None, "b", 30),
    make_voucher_line(4, MARCH, "V1", "a", None, ruc_proveedor="1", es_refrigerado=1),
    make_voucher_line(5, MARCH, "V2", "c", 1),
    make_voucher_line(6, MARCH, "V2", "c", 2, estrategia="E", meta="1"),
    make_voucher_line(7, APRIL, "V1", None, 5, estrategia="E"),
    make_voucher_line(7, APRIL, "V1", None, 5, estrategia="E"),
]
LEDGER = [
    (FEBRUARY, 3, 1, 2, 0, 2, 30),
    (MARCH, 3, 0, 1, 1, 3, 22),
    (APRIL, 2, 0, 0, 1, 3, 7),
]
VOUCHER_FACTS = [
    ("V1", "a", date(2024, 1, 3), None, "1", "REFRIGERADO", None, None, None, -2),
    ("V1", None, date(2024, 1, 3), None, None, "CARGA SECA", None, None, 5, -2),
    ("V2", "c", date(2024, 1, 3), None, None, "CARGA SECA", "E", "1", 2, -2),
]


def test_incremental_voucher_load_recovers_from_failure_and_is_idempotent(
    spark, warehouse, stop_at
):
    feed_df = make_df(spark, "voucher_lines", VOUCHERS)

    def collect_dimension_members():
        return [
            set(collect_sorted_rows(warehouse.voucher_mart(dimension.name).read()))
            for dimension in DIMENSIONS
        ]

    vouchers.load_pending_batches(
        warehouse, feed_df.filter(F.col("drop_date") <= FEBRUARY)
    )
    stop_at(vouchers.FACTS)
    with pytest.raises(JobError, match="stopped"):
        vouchers.load_pending_batches(
            warehouse, feed_df.filter(F.col("drop_date") <= MARCH)
        )
    assert_rows(vouchers.read_ledger(warehouse), LEDGER[:1])
    members_at_failure = collect_dimension_members()

    vouchers.load_staged(warehouse)
    vouchers.load_pending_batches(warehouse, feed_df)
    assert_rows(vouchers.read_ledger(warehouse), LEDGER)
    assert_rows(vouchers.read_facts(warehouse), VOUCHER_FACTS)

    vouchers.stage(warehouse, feed_df)
    vouchers.load_staged(warehouse)
    assert_rows(vouchers.read_ledger(warehouse), LEDGER)
    assert_rows(vouchers.read_facts(warehouse), VOUCHER_FACTS)
    assert collect_dimension_members() == members_at_failure
    assert collect_sorted_rows(warehouse.voucher_mart("dim_proveedor").read()) == [
        (1, "2", None, FEBRUARY),
        (2, "1", None, MARCH),
    ]
    assert warehouse.staging(vouchers.STAGED).read().count() == 0


def test_replayed_batch_does_not_overwrite_newer_data(spark, warehouse):
    february, march = (
        [make_voucher_line(1, day, "V1", "a", units)]
        for day, units in ((FEBRUARY, 10), (MARCH, 99))
    )
    for batch in (february, march, february):
        vouchers.stage(warehouse, make_df(spark, "voucher_lines", batch))
        vouchers.load_staged(warehouse)
    assert collect_sorted_rows(
        vouchers.read_facts(warehouse), "cantidad_despachada"
    ) == [(99,)]
    assert collect_sorted_rows(
        vouchers.read_ledger(warehouse), "drop_date", "units_total"
    ) == [(FEBRUARY, 10), (MARCH, 99)]


def test_late_arriving_batch_only_inserts_new_lines(spark, warehouse):
    march = [make_voucher_line(1, MARCH, "V1", "a", 99)]
    february = [
        make_voucher_line(1, FEBRUARY, "V1", "a", 10),
        make_voucher_line(2, FEBRUARY, "V2", "a", 1),
    ]
    for batch in (march, february):
        vouchers.load_pending_batches(warehouse, make_df(spark, "voucher_lines", batch))
    assert collect_sorted_rows(
        vouchers.read_facts(warehouse), "nro_pecosa", "cantidad_despachada"
    ) == [("V1", 99), ("V2", 1)]
    assert collect_sorted_rows(
        vouchers.read_ledger(warehouse), "drop_date", "units_total"
    ) == [(FEBRUARY, 100), (MARCH, 99)]


def load_numbered_vouchers(warehouse, day, numbers):
    lines = [make_voucher_line(n, day, f"{n:06}", "a", day.month) for n in numbers]
    vouchers.load_pending_batches(
        warehouse, make_df(warehouse.spark, "voucher_lines", lines)
    )
    return warehouse.voucher_mart(vouchers.FACTS)


def load_numbered_requests(warehouse, day, numbers):
    lines = [
        {"src_seq": n, "drop_date": day, "nrocd": f"{n:06}", "cantidad": str(day.month)}
        for n in numbers
    ]
    return requests.load_requests(
        warehouse, make_df(warehouse.spark, "request_lines", lines)
    )


@pytest.mark.parametrize("load", [load_numbered_vouchers, load_numbered_requests])
def test_upserting_recent_corrections_rewrites_few_files(mart, configure, load):
    configure("spark.sql.shuffle.partitions", "32")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    initial_files = set(load(mart, FEBRUARY, range(6400)).files())
    assert len(initial_files) == 32

    configure("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert (
        len(initial_files - set(load(mart, MARCH, range(6100, 6500, 10)).files())) <= 3
    )
    fact_table = load(mart, APRIL, [*range(6300, 6600, 10), 50])
    assert len(initial_files - set(fact_table.files())) <= 4
    assert collect_sorted_rows(
        fact_table.read().groupBy("cantidad_despachada").count()
    ) == [(2, 6369), (3, 20), (4, 31)]


def test_chained_lookups_detect_hot_keys_only_once(
    spark, mart, no_broadcast, monkeypatch
):
    calls, df_class = [], type(spark.range(0))
    original_freq_items = df_class.freqItems
    monkeypatch.setattr(
        df_class,
        "freqItems",
        lambda *args: calls.append(args) or original_freq_items(*args),
    )
    assert load_numbered_requests(mart, MARCH, range(10)).read().count() == 10
    assert len(calls) == 1


def test_requests_are_upserted_quarantined_and_repaired(spark, mart):
    def load(*rows, strict=False):
        defaults = {"drop_date": FEBRUARY, "nrocd": "1", "codmef": "100"}
        table = requests.load_requests(
            mart,
            make_df(spark, "request_lines", [defaults | row for row in rows]),
            strict,
        )
        return collect_sorted_rows(
            table.read(), "nro_solicitud", "id_producto", "nro_pecosa"
        )

    initial_facts = [("1_100_007", 1, "PENDIENTE"), ("1_100_008", 0, "PENDIENTE")]
    assert (
        load({"src_seq": 1, "codigosiga": "007"}, {"src_seq": 2, "codigosiga": "008"})
        == initial_facts
    )

    next_batch = {"src_seq": 3, "codigosiga": "007", "nropecosa": "V1"}, {
        "src_seq": 4,
        "fechacreacion": "31/02/2024",
    }
    with pytest.raises(RejectedRows, match="fechacreacion"):
        load(*next_batch, strict=True)
    assert load() == initial_facts
    assert load(*next_batch) == [("1_100_007", 1, "V1"), initial_facts[1]]
    assert collect_sorted_rows(mart.quarantine(requests.FACTS).read(), "src_seq") == [
        (4,)
    ]

    mart.mart("dim_producto").append(
        make_df(spark, "dim_producto", [(2, "008", None, "VENDA")])
    )
    assert_rows(
        requests.repair_default_products(mart), [("1_100_008", "008", True, "VENDA", 0)]
    )
    assert_rows(requests.repair_default_products(mart), [])
    assert load() == [("1_100_007", 1, "V1"), ("1_100_008", 2, "PENDIENTE")]
