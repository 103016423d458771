"""Test the business rules with examples small enough to verify by hand."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from supplymart.plans import calendar, feed_quality, kpis, operations
from tests.building import (
    FEBRUARY,
    MARCH,
    make_dispatch_line,
    make_df,
    make_star_schema,
)
from tests.comparing import assert_rows, collect_sorted_rows

REGISTRY = [
    {
        "src_seq": 1,
        "cod_ue": "01",
        "nombre": "Clínica Zultavo Norte",
        "departamento": "costa ",
    },
    {
        "src_seq": 2,
        "cod_ue": "02",
        "nombre": "HOSPITAL DE MIRALAGO",
        "departamento": "SIERRA",
    },
    {"src_seq": 3, "cod_ue": None, "nombre": "Miralago", "departamento": "SELVA"},
    {"src_seq": 4, "cod_ue": "04", "nombre": "Hospital Nacional"},
]
DESTINATIONS = {
    0: ("01", "a placeholder"),
    1: ("01", "Miralago"),
    2: ("2", "Instituto Miralago"),
    3: (None, "NORTE de Tavo"),
    4: (None, "Hospital Nacional"),
    5: (None, "Zul Nor"),
    6: (None, "Clínica Sultabo Norte"),
}


@pytest.fixture
def places(spark):
    location_rows = [
        {"id_ubicacion": location_id, "codigo_destino": code, "punto_destino": name}
        for location_id, (code, name) in DESTINATIONS.items()
    ]
    return make_df(spark, "dim_ubicacion", location_rows), make_df(
        spark, "facility_registry", REGISTRY
    )


def test_lead_time_keeps_negative_durations_and_only_active_shipped_lines(spark):
    star = make_star_schema(
        spark,
        {"id_fecha_salida_almacen": 20240111, "monto_total": Decimal(5)},
        {"id_fecha_emision_pecosa": 20240104, "id_fecha_salida_almacen": 20240101},
        {"id_fecha_salida_almacen": 20240301, "anulado": None},
        {"id_fecha_salida_almacen": 20340101},
    )
    assert_rows(
        kpis.lead_time_by_department(star), [("TYPED", 2, 5, Decimal("3.50"), 0)]
    )


def test_line_is_open_from_issue_to_day_before_dispatch_and_overdue_after_sla(spark):
    same_day_dispatch = {
        "id_fecha_emision_pecosa": 20240105,
        "id_fecha_salida_almacen": 20240105,
    }
    star = make_star_schema(
        spark, {"id_fecha_salida_almacen": 20240104}, same_day_dispatch
    )
    backlog_rows = collect_sorted_rows(
        operations.daily_backlog(star, service_days=1),
        "fecha",
        "abiertos",
        "fuera_de_plazo",
    )
    expected = [(1, 0), (1, 0), (1, 1), (0, 0), (0, 0)]
    assert backlog_rows == [
        (date(2024, 1, 1) + timedelta(day_offset), *counts)
        for day_offset, counts in enumerate(expected)
    ]


def test_mistyped_year_adds_only_that_year_to_calendar(spark):
    lines_df = make_df(
        spark,
        "dispatch_lines",
        [make_dispatch_line(1, fec_pedido="5/1/0204", fec_vencimiento="9999-12-31")],
    )
    missing_days_df = calendar.build_missing_days(
        make_star_schema(spark).calendar, lines_df
    )
    assert_rows(missing_days_df.groupBy("anio").count(), [(204, 366), (9999, 365)])


def test_corrections_are_compared_after_standardization(spark):
    versions = [
        make_dispatch_line(3, FEBRUARY, n_pecosa="V"),
        make_dispatch_line(
            1, MARCH, n_pecosa=" V", anulados="false", fec_emision_pecosa="2024-01-10"
        ),
        make_dispatch_line(2, MARCH, n_pecosa="V", total=None),
    ]
    feed_df = make_df(spark, "dispatch_lines", versions)
    assert_rows(
        feed_quality.build_correction_log(feed_df), [(2, "total", MARCH, 1, "20", None)]
    )
    assert_rows(
        feed_quality.find_duplicate_keys(feed_df),
        [("V", "007", "L1", 3, 2, 2, True, 2)],
    )
