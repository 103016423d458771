"""Test the mart's relational database backend using the embedded database bundled with Spark."""

import pytest
from py4j.protocol import Py4JJavaError
from supplymart.schemas import STAR_SCHEMA
from supplymart.sources.database import ACTION_COLUMN, DELETE, INSERT, Database
from tests.building import make_df
from tests.comparing import assert_rows


@pytest.fixture
def database(spark):
    return Database.in_process(spark)


def apply_note_changes(database, column, *rows):
    changes_df = make_df(
        database.spark, f"id int, {column} string, {ACTION_COLUMN} int", list(rows)
    )
    database.create("notes", changes_df.drop(ACTION_COLUMN))
    database.apply("notes", changes_df, "id", [])


def test_failed_change_preserves_existing_rows(database):
    apply_note_changes(database, "note", (1, "old", INSERT), (2, None, INSERT))
    with pytest.raises(Py4JJavaError, match="other"):
        apply_note_changes(database, "other", (1, None, DELETE), (3, "new", INSERT))
    assert_rows(database.read("notes", "id"), [(1, "old"), (2, None)])


def test_deduplicates_rows_written_by_retried_task(database):
    apply_note_changes(database, "note", *[(1, "a", INSERT), (2, "b", INSERT)] * 2)
    assert_rows(database.read("notes", "id"), [(1, "a"), (2, "b")])


def test_rejects_sql_injection_in_table_name(database):
    with pytest.raises(ValueError):
        database.read("notes; DROP TABLE notes", "id")
