"""Boundary tests for every report, with hand-computed expected rows."""

from datetime import date
from decimal import Decimal

import pytest

from supplymart.jobs import reports
from supplymart.plans import kpis, mart_quality, operations, requests
from supplymart.risk import analysis
from supplymart.sources.csv_files import read_text_csv
from supplymart.sources.star import StarSchema
from tests.building import FEBRUARY, MARCH, make_df, make_star_schema
from tests.comparing import assert_rows, collect_sorted_rows

AFTER_30_DAYS = {"id_fecha_salida_almacen": 20240131}
AFTER_31_DAYS = {"id_fecha_salida_almacen": 20240201}
MISSING_MEMBER_ID = 77
TEXT_LIMITS = {
    "dim_tiempo": {"mes_nombre": 20, "dia_semana": 20},
    "dim_ubicacion": {
        "codigo_destino": 50,
        "disa_diresa": 255,
        "punto_destino": 255,
        "departamento": 100,
        "provincia": 100,
        "distrito": 100,
    },
    "dim_producto": {"codigo_siga": 50, "codigo_sismed": 50, "descripcion": 255},
    "dim_estrategia": {"estrategia": 150, "meta": 50},
    "fact_distribucion": {
        "nro_pecosa": 100,
        "nro_cd": 100,
        "nro_cargo_pecosa": 100,
        "nro_lote": 100,
        "responsable_coordinacion": 255,
        "nombre_recepcionista_sistema": 255,
    },
}


def scored(score, **fields):
    return {"riesgo_sal": Decimal(score)} | fields


def test_top_products_put_null_totals_first_and_break_ties_by_name_with_nulls_last(
    spark,
):
    star = make_star_schema(
        spark,
        {"id_estrategia": 0, "cantidad_despachada": 7},
        {"cantidad_despachada": 3, "monto_total": Decimal("1.50"), "anulado": True},
        {"cantidad_despachada": 4},
        {"id_producto": 2},
        {"id_producto": MISSING_MEMBER_ID, "cantidad_despachada": 99},
        dim_producto=[(1, "007", "S1", "GASA"), (2, "008", "S2", "VENDA")],
    )
    assert kpis.top_products(star, k=2).collect() == [
        ("VACUNAS", "S2", "VENDA", None, None),
        ("VACUNAS", "S1", "GASA", 7, Decimal("1.50")),
    ]


def test_risk_bands_start_at_40_and_70_percent_and_ties_break_by_id(spark):
    facts = [
        *map(scored, ("0.39", "0.40", "0.69", "0.70", "0.39")),
        {},
        scored("0.99", id_ubicacion=MISSING_MEMBER_ID),
    ]
    riskiest_df = kpis.riskiest_dispatches(make_star_schema(spark, *facts), k=4)
    assert [
        (row.id_hecho, row.categoria_riesgo_sla) for row in riskiest_df.collect()
    ] == [
        (3, "ALTO RIESGO"),
        (2, "RIESGO MEDIO"),
        (1, "RIESGO MEDIO"),
        (0, "BAJO RIESGO"),
    ]


def test_sla_is_met_at_30_days_and_breached_at_31(spark):
    exit_before_issue = {
        "id_fecha_emision_pecosa": 20240210,
        "id_producto": MISSING_MEMBER_ID,
    } | AFTER_31_DAYS
    star = make_star_schema(
        spark,
        AFTER_30_DAYS,
        AFTER_31_DAYS,
        exit_before_issue,
        AFTER_30_DAYS | {"anulado": None},
        {},
    )
    assert_rows(
        kpis.sla_compliance(star),
        [
            ("total", "TOTAL", 3, 2, 2 / 3),
            ("departamento", "TYPED", 3, 2, 2 / 3),
            ("estrategia", "VACUNAS", 3, 2, 2 / 3),
            ("producto", "007", 2, 1, 0.5),
            ("producto", None, 1, 1, 1.0),
            ("mes", "2024-01", 2, 1, 0.5),
            ("mes", "2024-02", 1, 1, 1.0),
        ],
    )


def test_null_location_is_not_a_subtotal_and_null_flag_is_not_a_cancellation(spark):
    star = make_star_schema(
        spark,
        {"anulado": True, "monto_total": Decimal(5)},
        {"anulado": None, "monto_total": Decimal(2)},
        {"anulado": True, "id_ubicacion": 0},
        {"anulado": True, "id_ubicacion": MISSING_MEMBER_ID},
    )
    named_location = ("TYPED", None, None, 2, 1, 7, 5)
    null_location = (None, None, None, 1, 1, 0, 0)
    rollup_rows = [
        (level, *location)
        for level in (1, 2, 3)
        for location in (named_location, null_location)
    ]
    assert_rows(
        kpis.cancellations_by_place(star),
        [(0, None, None, None, 3, 2, 7, 5), *rollup_rows],
    )


def test_ageing_is_relative_to_latest_issue_date_across_all_facts(spark):
    def make_unreconciled(issue_date_key, voucher):
        return {
            "id_fecha_conciliacion": -1,
            "id_fecha_emision_pecosa": issue_date_key,
            "nro_pecosa": voucher,
        }

    latest_fact = {
        "id_fecha_emision_pecosa": 20240430,
        "anulado": True,
        "id_fecha_conciliacion": -1,
    }
    facts = (
        make_unreconciled(20240331, "A"),
        make_unreconciled(20240330, "B"),
        make_unreconciled(20240131, "B"),
        make_unreconciled(20240130, None),
    )
    assert_rows(
        operations.reconciliation_ageing(make_star_schema(spark, latest_fact, *facts)),
        [
            (None, "0-30", 1, 1, 0, date(2024, 3, 31)),
            (None, "31-90", 2, 1, 0, date(2024, 1, 31)),
            (None, "91-180", 1, 0, 0, date(2024, 1, 30)),
        ],
    )


def test_lot_is_critical_with_shelf_life_under_180_days_or_risk_at_least_70_percent(
    spark,
):
    def make_fact(lot_number, shelf_life_days, **fields):
        return {
            "nro_lote": lot_number,
            "dias_vida_util_lote_emision": shelf_life_days,
        } | fields

    star = make_star_schema(
        spark,
        make_fact("A", 179, cantidad_despachada=4),
        make_fact("A", -1, id_ubicacion=0),
        make_fact("A", 180, cantidad_despachada=50),
        make_fact("B", None) | scored("0.70"),
        make_fact("C", 180) | scored("0.69"),
        make_fact(None, 0),
    )
    assert_rows(
        operations.critical_lots(star),
        [
            ("007", "A", 2, 1, 2, 4, -1, None),
            ("007", "B", 1, 0, 1, 0, None, Decimal("0.70")),
        ],
    )


def test_exposure_counts_differences_above_one_after_rounding_computed_total_half_up(
    spark,
):
    line_item = {"cantidad_despachada": 1, "precio_unitario": Decimal("10.005")}
    totals = Decimal("11.01"), Decimal("11.02"), Decimal("9.00"), None
    star = make_star_schema(
        spark, *(line_item | {"monto_total": total} for total in totals)
    )
    assert_rows(
        mart_quality.discrepancy_exposure(star),
        [("VACUNAS", None, 4, 3, Decimal("1.01"), Decimal("11.02"))],
    )


def test_price_outliers_differ_from_lower_median_by_more_than_a_factor_of_three(spark):
    prices = "0", "0.999999", "1", "3", "4", "9", "9.000001"
    outliers_df = mart_quality.price_outliers(
        make_star_schema(
            spark, *({"precio_unitario": Decimal(price)} for price in prices)
        )
    )
    assert_rows(
        outliers_df,
        [
            (1, "007", Decimal("0.999999"), 3, "BAJO"),
            (6, "007", Decimal("9.000001"), 3, "ALTO"),
        ],
    )


def test_tied_scores_share_an_alert_threshold(spark):
    facts = (
        scored("0.70", **AFTER_31_DAYS),
        scored("0.70", **AFTER_30_DAYS),
        scored("0.69", **AFTER_31_DAYS),
    )
    assert_rows(
        analysis.alert_thresholds(
            make_star_schema(spark, *facts, scored("0.99"), AFTER_31_DAYS)
        ),
        [
            (Decimal("0.70"), 1, 1, 1, 0, 0.5, 0.5),
            (Decimal("0.69"), 2, 1, 0, 0, 2 / 3, 1.0),
        ],
    )


def make_request_and_voucher_feeds(spark, request_rows, voucher_rows):
    request_columns = ("src_seq", "drop_date", "nrocd", "nropecosa", "cantidad")
    voucher_columns = ("src_seq", "drop_date", "nro_pecosa", "cantidad_despachada")
    return (
        make_df(
            spark,
            "request_lines",
            [dict(zip(request_columns, row), codigosiga="007") for row in request_rows],
        ),
        make_df(
            spark,
            "voucher_lines",
            [
                dict(zip(voucher_columns, row), codigo_siga="007")
                for row in voucher_rows
            ],
        ),
    )


REQUEST_ROWS = [
    (1, MARCH, "1", "A", "10"),
    (2, FEBRUARY, "1", "A", "99"),
    (3, MARCH, "2", "B", "10"),
    (4, MARCH, "3", "C", "10"),
    (5, MARCH, "4", None, "10"),
    (6, MARCH, "5", "D", "0"),
]
VOUCHER_ROWS = [
    (1, MARCH, "A", 15),
    (2, MARCH, "B", 9),
    (3, MARCH, "B", 4),
    (4, MARCH, "C", -2),
    (5, MARCH, "E", 1),
]


def test_fill_rate_uses_latest_rows_and_clamps_filled_quantity_between_zero_and_requested(
    spark,
):
    assert_rows(
        requests.compute_fill_rate(
            *make_request_and_voucher_feeds(spark, REQUEST_ROWS, VOUCHER_ROWS)
        ),
        [(None, 4, 1, 2, 40, 14, 0.35)],
    )


def test_reconciliation_stores_unmatched_join_keys(spark, warehouse):
    unmatched_rows = [
        (None, "007", 1, 0, 0, "null_key"),
        ("D", "007", 1, 0, 0, "request_only"),
        ("E", "007", 0, 1, 0, "voucher_only"),
    ]
    matched_rows = [
        ("A", "007", 2, 1, 2, "both"),
        ("B", "007", 1, 2, 2, "both"),
        ("C", "007", 1, 1, 1, "both"),
    ]
    assert_rows(
        reports.reconcile_feeds(
            warehouse,
            *make_request_and_voucher_feeds(spark, REQUEST_ROWS, VOUCHER_ROWS)
        ),
        unmatched_rows + matched_rows,
    )
    assert_rows(warehouse.report("unmatched_keys").read(), unmatched_rows)


def test_exported_profile_includes_statistics_for_every_field(spark, tmp_path):
    feed_df = make_df(
        spark,
        "src_seq int, units string, day string",
        [(1, "2", "1/2/2024"), (2, "2.5", None)],
    )
    reports.profile_feed(feed_df, str(tmp_path))
    [output_path] = tmp_path.iterdir()
    assert collect_sorted_rows(read_text_csv(spark, str(output_path))) == [
        ("day", "FECHA", "1", "50.00", "1", "1/2/2024"),
        ("units", "NUMERICO", "0", "0.00", "2", "2 | 2.5"),
    ]


@pytest.mark.parametrize("excess", [0, 1])
def test_max_length_constraint_flags_only_strings_over_the_limit(spark, excess):
    tables = {
        name: make_df(
            spark,
            name,
            [{column: "ñ" * (limit + excess) for column, limit in limits.items()}],
        )
        for name, limits in TEXT_LIMITS.items()
    }
    violations_df = mart_quality.find_constraint_violations(
        StarSchema(tables.get)
    ).filter("rule = 'max_length'")
    expected = [
        (name, column)
        for name, limits in TEXT_LIMITS.items()
        for column in limits
        if excess
    ]
    assert_rows(violations_df.select("table_name", "column_name"), expected)
