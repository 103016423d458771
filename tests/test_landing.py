"""Tests for the file cleaner against a pure-Python reference and on a real directory. Malformed files are synthetic."""

import csv
import io
import os
import random
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from supplymart.errors import MissingInput
from supplymart.jobs.landing import (
    clean_landed_files,
    clean_landing_folder,
    get_outcome_table,
    read_cleaned_files,
)
from supplymart.plans.landing import (
    DEFAULT_RULES,
    WINDOWS_RULES,
    CleaningRules,
    extract_cleaned_records,
    cleaned_text,
    overlong_records,
    parse_files,
)
from supplymart.queries import landing, requests, staging, streams
from supplymart.queries.inputs import read
from supplymart.schemas import DATASET_LAYOUTS, RAW_REGISTRY, REQUEST, SOURCE_HEADERS
from supplymart.sources.landing import list_folder
from tests import plain_cleaner
from tests.building import FEBRUARY, add_file, make_df, make_landed_files
from tests.comparing import (
    assert_matches_sql,
    assert_rows,
    connect_duckdb,
    collect_sorted_rows,
)


@pytest.fixture(scope="module")
def files(awkward_dir):
    rows = pq.read_table(f"{awkward_dir}/landing_files.parquet").to_pylist()
    return sorted(rows, key=lambda file: (file["landed_at"], file["file_id"]))


def reference_clean_files(files, rules):
    return {
        file["file_id"]: plain_cleaner.clean(
            file["file_name"], file["file_bytes"], rules.charsets
        )
        for file in files
        if file["file_name"].endswith(".csv")
    }


def reference_records_by_key(files, headers, required_column):
    """Return non-empty records from files with the required column, keyed by (file_id, record_no) in arrival order."""
    records = {}
    for file_id, result in reference_clean_files(files, DEFAULT_RULES).items():
        header = [name.lower() for name in result.header]
        column_indices = {
            name: header.index(text.lower())
            for name, text in headers.items()
            if text.lower() in header
        }
        if not result.failed and required_column in column_indices:
            for record_no, cells in enumerate(result.kept, start=1):
                records[file_id, record_no] = {
                    name: cells[index] or None for name, index in column_indices.items()
                }
    return {key: record for key, record in records.items() if any(record.values())}


@pytest.fixture(scope="module")
def files_as_feeds(spark, files, awkward_dir, tmp_path_factory):
    """Create a data directory whose dispatch and request feeds contain the landing files' records."""
    data_dir = tmp_path_factory.mktemp("files-as-feeds")
    feeds = {
        "dispatch_lines": reference_records_by_key(files, SOURCE_HEADERS, "n_pecosa"),
        "request_lines": reference_records_by_key(
            files, {name: name for name in REQUEST}, "nrocd"
        ),
    }
    for name, records in feeds.items():
        add_file(
            data_dir,
            name,
            [
                row | {"src_seq": n, "drop_date": FEBRUARY}
                for n, row in enumerate(records.values())
            ],
        )
    for name in DATASET_LAYOUTS.keys() - feeds.keys():
        (data_dir / f"{name}.parquet").symlink_to(f"{awkward_dir}/{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def as_feed(files, files_as_feeds):
    """Return a function that runs dispatch feed SQL on landing records, mapping src_seq to (file_id, record_no)."""
    keys_by_seq = dict(
        enumerate(reference_records_by_key(files, SOURCE_HEADERS, "n_pecosa"))
    ) | {None: (None, None)}

    def run_query(sql):
        with connect_duckdb(files_as_feeds) as connection:
            result = connection.sql(sql)
            seq_index = result.columns.index("src_seq")
            return [
                (*row[:seq_index], *keys_by_seq[row[seq_index]], *row[seq_index + 1 :])
                for row in result.fetchall()
            ]

    return run_query


def test_file_outcomes_match_reference(spark, awkward_dir, files):
    expected = [
        (
            (file_id, result.encoding, "failed", None, None, None)
            if result.failed
            else (
                file_id,
                result.encoding,
                "cleaned",
                len(result.overlong),
                result.dropped,
                len(result.kept),
            )
        )
        for file_id, result in reference_clean_files(files, WINDOWS_RULES).items()
    ]
    assert_rows(
        landing.clean_landing_zone(spark, awkward_dir).drop("file_name"), expected
    )


def test_cleaned_records_match_reference(spark, awkward_dir, files):
    expected = [
        (file_id, record_no, cells)
        for file_id, result in reference_clean_files(files, WINDOWS_RULES).items()
        for record_no, cells in enumerate(result.kept, start=1)
        if not result.failed
    ]
    assert_rows(landing.clean_landing_records(spark, awkward_dir), expected)


def test_records_with_too_many_fields_are_quarantined(spark, awkward_dir, files):
    expected = [
        (
            file_id,
            record_no,
            len(result.header),
            field_count,
            "file_failed" if result.failed else "skipped",
        )
        for file_id, result in reference_clean_files(files, WINDOWS_RULES).items()
        for record_no, field_count in result.overlong.items()
    ]
    assert_rows(landing.quarantine_bad_records(spark, awkward_dir), expected)


def test_detected_encodings_match_reference(spark, awkward_dir, files):
    expected = []
    for file in files:
        content = file["file_bytes"]
        charset = plain_cleaner.detect_charset(
            content, ["ascii", "utf-8", "cp1252", "latin1"]
        )
        has_bom = content.startswith("\ufeff".encode())
        char_count = len(content.decode(charset))
        expected.append(
            (
                file["file_id"],
                charset,
                has_bom,
                len(content),
                char_count,
                charset == "utf-8",
            )
        )
    assert_rows(landing.detect_file_encodings(spark, awkward_dir), expected)


def test_staged_dispatch_files_match_sql(spark, awkward_dir, as_feed):
    expected = as_feed(
        f"SELECT * EXCLUDE (drop_date) FROM ({staging.STAGED_DISPATCHES_SQL})"
    )
    assert_rows(staging.stage_dispatch_files(spark, awkward_dir), expected)


def test_staged_registry_files_match_reference(spark, awkward_dir, files):
    fields = {name: name for name in RAW_REGISTRY if name != "nombre"}
    expected = [
        (*key, *record.values())
        for key, record in reference_records_by_key(files, fields, "cod_ue").items()
        if all(
            len(text or "") <= limit
            for text, limit in zip(record.values(), (50, 100, 100, 100, 50, 50))
        )
    ]
    assert_rows(staging.stage_registry_files(spark, awkward_dir), expected)


def test_request_facts_from_files_match_sql(spark, awkward_dir, files_as_feeds):
    facts_df = requests.load_request_fact_from_files(spark, awkward_dir)
    assert_matches_sql(facts_df, requests.REQUEST_FACTS_SQL, files_as_feeds)


def test_streaming_ingestion_matches_sql(spark, awkward_dir, as_feed):
    expected = as_feed(f"""
        SELECT n_pecosa, codigo_siga, lotes, src_seq, cantidades, total, anulados, count(*) OVER line
        FROM ({staging.STAGED_DISPATCHES_SQL}) WHERE n_pecosa IS NOT NULL
        WINDOW line AS (PARTITION BY n_pecosa, codigo_siga, lotes) QUALIFY src_seq = max(src_seq) OVER line
    """)
    assert_rows(streams.stream_ingest_landing_files(spark, awkward_dir), expected)


def test_writes_cleaned_files_and_archives_originals(
    spark, awkward_dir, files, warehouse
):
    outcomes_df = clean_landed_files(
        warehouse, read(spark, awkward_dir, "landing_files")
    ).filter("status = 'cleaned'")
    originals = {file["file_id"]: file["file_bytes"] for file in files}
    expected = reference_clean_files(files, DEFAULT_RULES)
    for outcome in outcomes_df.collect():
        cleaned_path, archive_path = (
            Path(path.removeprefix("file://"))
            for path in (outcome.cleaned_path, outcome.archive_path)
        )
        result = expected[outcome.file_id]
        records = [
            result.header,
            *([cell or "" for cell in cells] for cells in result.kept),
        ]
        assert plain_cleaner.split(cleaned_path.read_bytes().decode()) == records
        assert archive_path.read_bytes() == originals[outcome.file_id]
        assert cleaned_path.resolve().parent == Path(
            warehouse.root, "files", "cleaned", str(outcome.file_id)
        )


def test_cleaned_text_matches_csv_writer_output(spark):
    rng = random.Random(10)
    fragments = [
        "a",
        "ñ€",
        "NA",
        "-1.#IND",
        " ",
        "\xa0",
        ";",
        ";",
        ";",
        '"',
        '""',
        '"a;b"',
        '"a""b"',
        "\n",
    ]
    texts = [
        "h1;h2\n" + "".join(rng.choices(fragments, k=rng.randrange(1, 6)))
        for _ in range(4000)
    ]
    contents = {
        f"dataset{n}.csv": text.encode("cp1252") for n, text in enumerate(texts)
    }
    parsed_df = parse_files(
        make_df(spark, "landing_files", make_landed_files(contents)), WINDOWS_RULES
    )
    for name, text in parsed_df.select("file_name", cleaned_text()).collect():
        result = plain_cleaner.clean(name, contents[name], WINDOWS_RULES.charsets)
        expected = io.StringIO()
        csv.writer(expected, delimiter=";", lineterminator="\n").writerows(
            [result.header, *result.kept]
        )
        assert text == (None if result.failed else expected.getvalue()), contents[name]


def test_folder_cleaning_is_idempotent_and_retries_failed_files(warehouse, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    assert clean_landing_folder(warehouse, str(landing_dir)).count() == 0

    contents = {
        "_año: 1%.csv": b"a;b\n \xf1 ;2\n",
        "empty.csv": b"",
        "long.csv": b"a\n1\n1;2\n",
        "a.txt": b"a\n1\n",
    }
    for name, content in contents.items():
        (landing_dir / name).write_bytes(content)
    assert collect_sorted_rows(
        clean_landing_folder(warehouse, str(landing_dir)), "file_name", "failure"
    ) == [
        ("_año: 1%.csv", None),
        ("empty.csv", "no header"),
        ("long.csv", "record 2 has too many fields"),
    ]
    written_files = {
        path.name: path.read_bytes() for path in Path(warehouse.root).rglob("*.csv")
    }
    assert written_files == {
        "CLEAN__año: 1%.csv": "a;b\nñ;2\n".encode(),
        f"{date.today():%Y%m%d}__año: 1%.csv": contents["_año: 1%.csv"],
    }

    version = get_outcome_table(warehouse).version()
    assert collect_sorted_rows(
        clean_landing_folder(warehouse, str(landing_dir)), "file_name"
    ) == [("empty.csv",), ("long.csv",)]
    assert get_outcome_table(warehouse).version() == version

    clean_landing_folder(
        warehouse,
        str(landing_dir),
        CleaningRules(charsets=["ascii"], tolerant_words=["LONG"]),
    )
    assert collect_sorted_rows(
        get_outcome_table(warehouse).read(), "file_name", "rows_bad"
    ) == [
        ("_año: 1%.csv", 0),
        ("empty.csv", None),
        ("long.csv", 1),
    ]
    assert sorted(os.listdir(landing_dir)) == sorted(contents)


def test_missing_source_file_fails_in_isolation_but_missing_cleaned_file_raises(
    spark, warehouse, tmp_path
):
    (tmp_path / "here.csv").write_text("a\n1\n")
    listing_df = list_folder(spark, str(tmp_path))
    missing_df = listing_df.withColumns(
        {"file_name": F.lit("gone.csv"), "path": F.lit(f"file://{tmp_path}/gone.csv")}
    )
    outcomes_df = clean_landed_files(warehouse, listing_df.union(missing_df))
    assert collect_sorted_rows(outcomes_df, "file_name", "failure") == [
        ("gone.csv", "cannot be opened"),
        ("here.csv", None),
    ]
    with pytest.raises(PySparkException, match="damaged: here.csv"):
        read_cleaned_files(
            outcomes_df.withColumn(
                "cleaned_path", F.concat("cleaned_path", F.lit(".gone"))
            )
        ).collect()


def test_large_file_is_cleaned_and_overlong_file_name_fails_in_isolation(
    warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr("supplymart.plans.landing.BLOCK_BYTES", 100)
    long_name = "n" * 246 + ".csv"
    for name, record_count in {"fine.csv": 1, "large.csv": 50, long_name: 1}.items():
        (tmp_path / name).write_text("a\n" + "1\n" * record_count)
    clean_landing_folder(warehouse, str(tmp_path))
    assert collect_sorted_rows(
        get_outcome_table(warehouse).read(),
        "file_name",
        "status",
        "rows_written",
        "failure",
    ) == [
        ("fine.csv", "cleaned", 1, None),
        ("large.csv", "cleaned", 50, None),
        (long_name, "failed", None, "cannot be written: file name too long"),
    ]
    written_files = [
        path.name
        for subdir in ("archive", "cleaned")
        for path in Path(warehouse.root, "files", subdir).glob("*/*")
    ]
    date_prefix = f"{date.today():%Y%m%d}"
    assert sorted(written_files) == [
        f"{date_prefix}_fine.csv",
        f"{date_prefix}_large.csv",
        "CLEAN_fine.csv",
        "CLEAN_large.csv",
    ]


@pytest.mark.parametrize(
    ("rules", "threshold"), [(DEFAULT_RULES, "10m"), (WINDOWS_RULES, "-1")]
)
def test_multi_block_file_cleaning_matches_reference(
    spark, warehouse, tmp_path, monkeypatch, configure, rules, threshold
):
    monkeypatch.setattr("supplymart.plans.landing.BLOCK_BYTES", 16)
    configure("spark.sql.autoBroadcastJoinThreshold", threshold)
    body = "".join(
        f'{n};"ñ;\r\n{"x" * n}\n""€"\r\nNA;\n\n{"€" * n}\n' for n in range(30)
    )
    contents = {
        "windows.csv": f"a;b\n{body}".encode("cp1252"),
        "dataset.csv": f"\ufeffa;b\n{body}1;2;3\n{body}4;5;6".encode(),
        "late.csv": b"\n" * 40 + b"a;b\n" + b"1;2\n" * 20 + b"\x81",
        "long.csv": f"a;b\n{body}1;2;3\n".encode(),
        "cut.csv": f'a;b\n{body}1;"2'.encode(),
        "header.csv": b"a;b",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    listing_df = list_folder(spark, str(tmp_path))
    outcomes_df = clean_landed_files(warehouse, listing_df, rules)
    expected_cleaned = []
    expected_overlong = []
    assert_rows(outcomes_df.select("file_name"), [(name,) for name in contents])
    for outcome in outcomes_df.collect():
        result = plain_cleaner.clean(
            outcome.file_name, contents[outcome.file_name], rules.charsets
        )
        assert (outcome.encoding, outcome.status) == (
            result.encoding,
            "failed" if result.failed else "cleaned",
        )
        expected_overlong += [
            (outcome.file_id, *record) for record in result.overlong.items()
        ]
        if result.failed:
            continue
        counts = (outcome.rows_bad, outcome.rows_dropped, outcome.rows_written)
        assert counts == (len(result.overlong), result.dropped, len(result.kept))
        cleaned_path, archive_path = (
            Path(path.removeprefix("file://"))
            for path in (outcome.cleaned_path, outcome.archive_path)
        )
        records = [
            result.header,
            *([cell or "" for cell in cells] for cells in result.kept),
        ]
        assert plain_cleaner.split(cleaned_path.read_bytes().decode()) == records
        assert archive_path.read_bytes() == contents[outcome.file_name]
        expected_cleaned += [
            (outcome.file_id, *record) for record in enumerate(result.kept, start=1)
        ]

    parsed_df = parse_files(listing_df, rules)
    assert_rows(extract_cleaned_records(parsed_df), expected_cleaned)
    assert_rows(
        overlong_records(parsed_df).select("file_id", "source_record_no", "fields"),
        expected_overlong,
    )
    assert_rows(
        extract_cleaned_records(read_cleaned_files(outcomes_df)), expected_cleaned
    )


def test_missing_folder_raises_missing_input(warehouse, tmp_path):
    with pytest.raises(MissingInput, match="landing folder"):
        clean_landing_folder(warehouse, str(tmp_path / "absent"))
