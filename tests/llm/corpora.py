"""Small test corpora. All texts are synthetic."""

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.building import make_df
from tests.comparing import connect_duckdb

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "host",
    "page",
    "boilerplate",
    "fingerprint",
    "first",
    "length",
    "ids",
    "piece",
    "offset",
    "score",
    "label",
    "weight",
    "slot",
    "shard",
    "matches",
    "n_words",
    "_salt",
    "a.b",
)


def generate_text(
    seed: int, num_words: int, syllables: str = "ka lo mi nu pe ra si to vu we"
) -> str:
    """Generate random text whose words consist of one to three of the given syllables."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


EDGE_CASE_ROWS = [
    (1, None, None, None, None),
    (2, "", "en", "a", 0),
    (3, " \t\r\n", "en", "a", 4),
    (4, "12 + 3 = 15", None, "a", None),
    (5, "Twice the very same row", "en", "b", 23),
    (5, "Twice the very same row", "en", "b", 23),
    (5, "and its id on another text", "de", "b", 26),
    (None, "A row without an id", "en", None, 19),
    (None, "Ünï\0code 漢字 😀 İß x", "fr", "b", 18),
    (6, generate_text(6, 150_000), "en", "a", 1),
    (7, "x" * 300_000, "en", "a", 1),
]


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a DataFrame of the texts with sequential IDs starting at 0."""
    return make_df(spark, "doc_id bigint, text string", list(enumerate(texts)))


def odd_documents(spark: SparkSession) -> DataFrame:
    """Create a DataFrame of EDGE_CASE_ROWS, plus CONFLICTING_COLUMNS and a map column Spark cannot hash or compare."""
    extra_columns = [F.lit(f"own {name}").alias(name) for name in CONFLICTING_COLUMNS]
    return make_df(spark, DOCUMENTS_SCHEMA, EDGE_CASE_ROWS).select(
        "*", *extra_columns, F.create_map(F.lit(1), F.lit(2)).alias("tags")
    )


def no_documents(spark: SparkSession) -> DataFrame:
    """Create an empty DataFrame with the documents schema."""
    return make_df(spark, DOCUMENTS_SCHEMA, [])


def table(data_dir: str, name: str) -> list[dict]:
    """Read a Parquet table from `data_dir` as a list of dicts."""
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def run_duckdb_query(sql: str, data_dir: str) -> list[tuple]:
    """Run a DuckDB query against a corpus directory and return the rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()
