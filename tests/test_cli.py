"""Test the CLI end to end, from warehouse deployment to reporting."""

import shlex

import pytest

from supplymart import commands
from supplymart.cli import main
from supplymart.schemas import SOURCE_HEADERS, VOUCHER
from supplymart.sources.csv_files import read_text_csv
from tests.building import make_dispatch_line, make_source_csv
from tests.comparing import collect_sorted_rows

REGISTRY_CSV = 'COD_UE;NOMBRE;DEPARTAMENTO;PROVINCIA;DISTRITO;NORTE;ESTE\n100;"Hospital\nZultavo";Peñón;P;D;1;2\n'


@pytest.fixture
def run(spark, capsys):
    def invoke(command_line, status=0):
        assert main(shlex.split(command_line)) == status
        captured = capsys.readouterr()
        return captured.err if status else captured.out

    return invoke


@pytest.mark.parametrize("command", commands.ALL_COMMANDS)
def test_every_command_has_help(capsys, command):
    with pytest.raises(SystemExit, match="0"):
        main([command.__name__.replace("_", "-"), "--help"])
    assert command.__doc__.split()[0] in capsys.readouterr().out


def test_deploy_enrich_score_and_show_workflow(
    spark, run, tiny_dir, tmp_path, scratch_left
):
    warehouse_arg = f"--warehouse {tmp_path}/warehouse"
    assert "fact_distribucion" in run(f"deploy {warehouse_arg} --data {tiny_dir}")
    assert "'externo'" in run(
        f"enrich {warehouse_arg} --registry {tiny_dir}/facility_registry.parquet"
    )
    run(
        f"score {warehouse_arg} --model {tiny_dir}/risk_trees.parquet --encoders {tiny_dir}/risk_rates.parquet"
    )
    report_path = run(
        f"show {warehouse_arg} --report risk_distribution --save {tmp_path}/out"
    ).strip()
    assert read_text_csv(spark, report_path).count() == 3
    assert scratch_left() == []


def test_builds_new_mart_from_raw_csv(run, warehouse, tmp_path):
    header = [name.upper() for name in SOURCE_HEADERS.values()]
    (tmp_path / "raw.csv").write_text(
        ";".join(header) + "\nRED; 0100 " + ";" * 26 + "10;2;25\n", encoding="utf-8"
    )
    assert "CODIGO DESTINO" in run(
        f"profile --feed {tmp_path}/raw.csv --output {tmp_path}/reports"
    )
    standardized_path = run(
        f"standardize --feed {tmp_path}/raw.csv --output {tmp_path}/standard"
    ).strip()
    assert "5.0" in run(f"audit --feed {standardized_path} --output {tmp_path}/reports")
    run(f"deploy --warehouse {warehouse.root}")
    run(f"stage --warehouse {warehouse.root} --standard {standardized_path} --strict")
    assert warehouse.staging("stg_despachos").read().first().codigo_destino == "0100"
    run(f"rebuild --warehouse {warehouse.root} --strict")
    assert warehouse.star().facts.first().id_ubicacion == 0


def test_trial_runs_without_warehouse(run, tiny_dir):
    assert "ALTO RIESGO" in run(
        f"trial --data {tiny_dir} --query kpis.kpi_risk_distribution"
    )


def test_stream_files_succeeds_on_empty_landing_directory(run, tmp_path):
    (tmp_path / "landing").mkdir()
    run(f"stream-files --warehouse {tmp_path}/warehouse --landing {tmp_path}/landing")


def test_missing_input_prints_error_without_traceback(run, tmp_path):
    message = run(
        f"enrich --warehouse {tmp_path} --registry {tmp_path}/absent.csv", status=1
    )
    assert message.startswith("supplymart: facility registry not found")


def test_audit_reads_multiline_fields_and_fails_on_malformed_records(run, tmp_path):
    def run_audit(records, status=0):
        (tmp_path / "in.csv").write_text(
            f"AÑO;CANTIDADES;PRECIO_UNITARIO;TOTAL\n{records}", encoding="cp1252"
        )
        return run(
            f"audit --feed {tmp_path}/in.csv --output {tmp_path}/reports", status
        ).replace(" ", "")

    assert "|2|1|50.0|480.0|480.0|" in run_audit('"a\nb";10;2;500\nc;10;100;1000\n')
    assert "record2ofin.csvhasmorefields" in run_audit(
        "a;1;1;1\na;b;10;2;20\n", status=1
    )
    assert "in.csvendsinsidequotes" in run_audit('"a;1;1;1\n', status=1)


def test_refresh_reads_cp1252_directory_and_rejects_missing_columns(
    run, mart, tiny_dir, tmp_path
):
    def run_refresh(*file_contents, status=0):
        for index, text in enumerate(file_contents):
            (tmp_path / "feed" / f"{index}.csv").write_text(text, encoding="cp1252")
        model_args = f"--model {tiny_dir}/risk_trees.parquet --encoders {tiny_dir}/risk_rates.parquet"
        input_args = f"--feed {tmp_path}/feed --registry {tmp_path}/r.csv"
        return run(f"refresh --warehouse {mart.root} {input_args} {model_args}", status)

    (tmp_path / "feed").mkdir()
    (tmp_path / "r.csv").write_text(REGISTRY_CSV, encoding="cp1252")
    original_csv, corrected_csv = (
        make_source_csv(make_dispatch_line(1, responsable='"Núñez\n€"', total=total))
        for total in ("1", "2")
    )
    assert "lacks the columns total" in run_refresh(
        original_csv.replace(";total", ";importe"), status=1
    )
    assert "1.csv lacks the columns total" in run_refresh(
        original_csv, make_source_csv().replace(";total", ""), status=1
    )
    run_refresh(original_csv, corrected_csv)
    [fact] = mart.star().facts.filter("id_hecho > 4").collect()
    assert (
        fact.responsable_coordinacion,
        fact.id_fecha_emision_pecosa,
        fact.monto_total,
    ) == ("Núñez €", 20240110, 2)


@pytest.mark.parametrize("command", ["enrich --registry", "enrich-files --source"])
def test_enrichment_reads_cp1252_file_with_multiline_fields(
    run, mart, tmp_path, command
):
    (tmp_path / "r.csv").write_text(REGISTRY_CSV, encoding="cp1252")
    assert "'codigo': 1" in run(f"{command} {tmp_path}/r.csv --warehouse {mart.root}")
    assert (
        mart.star().locations.filter("id_ubicacion = 1").first().departamento == "PEÑÓN"
    )


def test_source_files_are_audited_staged_and_rebuilt_into_facts(run, mart, tmp_path):
    for file_number in (1, 2):
        (tmp_path / f"{file_number}.csv").write_text(
            make_source_csv(make_dispatch_line(file_number)), encoding="utf-8"
        )
    assert "2.csv" in run(
        f"audit-files --source {tmp_path} --output {tmp_path}/reports --strict"
    )
    run(f"stage --warehouse {mart.root} --source {tmp_path} --strict")
    run(f"rebuild --warehouse {mart.root}")
    assert collect_sorted_rows(
        mart.star().facts, "nro_pecosa", "id_fecha_emision_pecosa"
    ) == [("V1", 20240110), ("V2", 20240110)]


def test_second_voucher_file_requires_distinct_drop_date(run, warehouse, tmp_path):
    for month in ("jan", "feb"):
        (tmp_path / f"{month}.csv").write_text(
            f"{';'.join(VOUCHER)}\n{month};2024-01-03;2024;2024-01-01\n"
        )
    load_command = f"load-vouchers --warehouse {warehouse.root} --feed {tmp_path}"
    run(f"{load_command}/jan.csv")
    assert "drop date of their own" in run(f"{load_command}/feb.csv", status=1)
    run(f"{load_command}/feb.csv --drop-date 2024-03-01")
    assert collect_sorted_rows(
        warehouse.voucher_mart("fact_logistica").read(), "nro_pecosa"
    ) == [("feb",), ("jan",)]
