"""Relational database access over JDBC.

Spark's JDBC writer commits each task separately, which would expose partial writes to readers. Rows are therefore
written in parallel to a run-specific staging table, then applied to the target table in a single transaction.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplymart.errors import JobError
from supplymart.schemas import STAR_SCHEMA, primary_key
from supplymart.sources.scratch import new_folder
from supplymart.sources.star import StarSchema

JDBC_URL_SETTING = "spark.supplymart.jdbc.url"

# The change type column read by `Database.apply`, and its allowed values.
ACTION_COLUMN = "load_action"
INSERT, UPDATE, DELETE = 1, 2, 3

_COPY_TAG_COLUMN = "load_copy"


def _quote_identifier(column: str) -> str:
    return '"' + column.replace('"', '""') + '"'


def _validate_table_name(table: str) -> str:
    if not re.fullmatch(r"[A-Za-z_]\w*(\.[A-Za-z_]\w*)?", table, re.ASCII):
        raise ValueError(f"not a plain table name: {table!r}")
    return table


@dataclass(frozen=True)
class Database:
    """JDBC client for a database with ANSI identifier quoting, such as PostgreSQL.

    `properties` are passed to JDBC and hold the credentials; `connections` limits concurrent task connections.
    The `schema` must already exist, and every table must have a unique numeric `key` column.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    schema: str = "datamart"
    connections: int = 8

    @classmethod
    def of_session(cls, spark: SparkSession) -> "Database":
        """Return the database configured by JDBC_URL_SETTING, or a new embedded one if it is unset."""
        url = spark.conf.get(JDBC_URL_SETTING, None)
        return cls(spark, url) if url else cls.in_process(spark)

    @classmethod
    def in_process(cls, spark: SparkSession) -> "Database":
        """Create an embedded Derby database (bundled with Spark) for local testing. Other processes cannot access it."""
        scheme, _, db_dir = new_folder(spark, "database").partition("://")
        if scheme != "file" or spark.sparkContext.master.partition("[")[0] != "local":
            raise JobError(
                f"set {JDBC_URL_SETTING} to a database that all executors can reach"
            )
        Path(db_dir).mkdir(parents=True)
        spark._jvm.java.lang.System.setProperty(
            "derby.stream.error.file", f"{db_dir}/derby.log"
        )
        return cls(spark, f"jdbc:derby:{db_dir}/data;create=true", connections=1)

    def star(self) -> StarSchema:
        """Return the dispatch star schema backed by this database."""
        return StarSchema(
            lambda table_name: self.read(
                table_name, primary_key(STAR_SCHEMA[table_name])
            )
        )

    def read(self, table_name: str, key: str) -> DataFrame:
        """Read a table in parallel, range-partitioned on `key`."""
        table = self._table(table_name)
        options = self._options()
        query = f'(SELECT MIN({_quote_identifier(key)}) AS "low", MAX({_quote_identifier(key)}) AS "high" FROM {table}) ends'
        min_key, max_key = self.spark.read.jdbc(
            self.url, query, properties=options
        ).first()
        return self.spark.read.jdbc(
            self.url,
            table,
            key,
            min_key or 0,
            max_key or 0,
            self.connections,
            properties=options,
        )

    def create(self, table_name: str, df: DataFrame) -> None:
        """Create an empty table with the schema of `df` if it does not already exist."""
        df.limit(0).write.jdbc(
            self.url, self._table(table_name), "ignore", self._options()
        )

    def apply(
        self,
        table_name: str,
        changes_df: DataFrame,
        key: str,
        updated_columns: Sequence[str],
    ) -> None:
        """Delete, update or insert each row according to ACTION_COLUMN, in one transaction. Other keys are unaffected."""
        table = self._table(table_name)
        columns = ", ".join(
            map(_quote_identifier, changes_df.drop(ACTION_COLUMN).columns)
        )
        with self._transaction_over(changes_df, key) as (statement, staging_table):
            action_clause = (
                f"FROM {staging_table} c WHERE c.{_quote_identifier(ACTION_COLUMN)} ="
            )
            key_condition = (
                f"AND c.{_quote_identifier(key)} = t.{_quote_identifier(key)}"
            )
            statement.execute(
                f"DELETE FROM {table} t WHERE EXISTS (SELECT 1 {action_clause} {DELETE} {key_condition})"
            )
            if updated_columns:
                statement.execute(
                    _build_update_statement(
                        table,
                        updated_columns,
                        f"{action_clause} {UPDATE} {key_condition}",
                    )
                )
            statement.execute(
                f"INSERT INTO {table} ({columns}) SELECT {columns} {action_clause} {INSERT}"
            )

    def update(self, table_name: str, changes_df: DataFrame, key: str) -> None:
        """Update rows matched on `key` with the non-key values of `changes_df`, including nulls, in one transaction."""
        table = self._table(table_name)
        with self._transaction_over(changes_df, key) as (statement, staging_table):
            source_clause = f"FROM {staging_table} c WHERE c.{_quote_identifier(key)} = t.{_quote_identifier(key)}"
            statement.execute(
                _build_update_statement(
                    table, changes_df.drop(key).columns, source_clause
                )
            )

    def _table(self, table_name: str) -> str:
        return _validate_table_name(f"{self.schema}.{table_name}")

    def _options(self) -> dict[str, str]:
        return {
            "batchsize": "10000",
            "fetchsize": "10000",
            "numPartitions": str(self.connections),
            **self.properties,
        }

    @contextmanager
    def _transaction_over(
        self, df: DataFrame, key: str
    ) -> Iterator[tuple[JavaObject, str]]:
        """Stage `df` and yield a JDBC statement and the staging table name. Commit on success, roll back on error."""
        staging_table = self._table(f"load_{uuid4().hex}")
        tagged_df = df.withColumn(
            _COPY_TAG_COLUMN,
            F.java_method(F.lit("java.lang.Math"), F.lit("random")).cast("double"),
        )
        tagged_df.limit(0).write.jdbc(self.url, staging_table, "error", self._options())
        connection = self._connect()
        statement = connection.createStatement()
        try:
            tagged_df.write.jdbc(self.url, staging_table, "append", self._options())
            _deduplicate_load_table(statement, staging_table, key)
            yield statement, staging_table
            connection.commit()
        finally:
            connection.rollback()
            statement.execute(f"DROP TABLE {staging_table}")
            connection.commit()
            connection.close()

    def _connect(self) -> JavaObject:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        connection.setAutoCommit(False)
        return connection


def _build_update_statement(
    table: str, columns: Sequence[str], source_clause: str
) -> str:
    assignments = ", ".join(
        f"{column} = (SELECT c.{column} {source_clause})"
        for column in map(_quote_identifier, columns)
    )
    return f"UPDATE {table} t SET {assignments} WHERE EXISTS (SELECT 1 {source_clause})"


def _deduplicate_load_table(
    statement: JavaObject, staging_table: str, key: str
) -> None:
    """Deduplicate the staging table on `key`, using the random tag as a tiebreaker.

    Duplicates occur when an executor is lost just after a task commits and the task is retried.
    """
    key = _quote_identifier(key)
    tag_column = _quote_identifier(_COPY_TAG_COLUMN)
    statement.execute(
        f"CREATE INDEX {staging_table.partition('.')[2]}_key ON {staging_table} ({key})"
    )
    duplicate_keys = statement.executeQuery(
        f"SELECT {key} FROM {staging_table} GROUP BY {key} HAVING COUNT(*) > 1"
    )
    if duplicate_keys.next():
        lower_tag_query = f"SELECT 1 FROM {staging_table} e WHERE e.{key} = r.{key} AND e.{tag_column} < r.{tag_column}"
        statement.execute(
            f"DELETE FROM {staging_table} r WHERE EXISTS ({lower_tag_query})"
        )
