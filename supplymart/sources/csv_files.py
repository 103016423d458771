"""Read and write single-schema, single-charset CSV datasets in the feed dialect: `;`, a header and doubled quotes.

As in the feeds, an empty field is null whether or not it is quoted, so '' is read back as null.
"""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplymart.schemas import TableSchema, to_ddl
from supplymart.sources import filesystem

# Null markers written by spreadsheets and DataFrame libraries.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_CSV_OPTIONS = {
    "sep": ";",
    "header": True,
    "escape": '"',
    # Unused in this dialect, but the default is NUL, which would be stripped from quoted fields.
    "charToEscapeQuoteEscaping": "\uffff",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_text_csv(
    spark: SparkSession, path: str, line_breaks: bool = True
) -> DataFrame:
    """Read a dataset written by `write_csv` with all columns as strings, converting missing-value tokens to null.

    `line_breaks` allows multiline fields, but each file must then be read by one task. Otherwise files are splittable.
    """
    filesystem.require_path(spark, path, "CSV input")
    df = spark.read.csv(filesystem.literal(path), multiLine=line_breaks, **_CSV_OPTIONS)
    columns = {name: F.col(f"`{name}`") for name in df.columns}
    return df.withColumns(
        {
            name: F.when(~column.isin(*MISSING_TOKENS), column)
            for name, column in columns.items()
        }
    )


def read_typed_csv(spark: SparkSession, path: str, schema: TableSchema) -> DataFrame:
    """Read a UTF-8 dataset with one record per line. Fail fast if the header or a record does not match `schema`."""
    filesystem.require_path(spark, path, "CSV input")
    return spark.read.csv(
        filesystem.literal(path),
        to_ddl(schema),
        mode="FAILFAST",
        enforceSchema=False,
        **_CSV_OPTIONS,
    )


def write_csv(df: DataFrame, parent_dir: str, prefix: str) -> str:
    """Write UTF-8 part files to a new timestamped directory under `parent_dir` and return its path.

    Previous exports are preserved. Array columns are serialized as JSON.
    """
    json_columns = {
        name: F.to_json(f"`{name}`")
        for name, dtype in df.dtypes
        if dtype.startswith("array")
    }
    output_dir = filesystem.RunFolder(
        df.sparkSession,
        parent_dir,
        f"{prefix}-{datetime.now(timezone.utc):%Y%m%dT%H%M%S}",
    )
    df.withColumns(json_columns).write.csv(output_dir.path, **_CSV_OPTIONS)
    return output_dir.path
