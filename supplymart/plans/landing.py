"""Parse landed files into cleaned records.

Each file is read with its own charset and header, and errors are isolated per file. Files from a listing are read in
blocks and validated in parts of roughly one block, so no task holds a whole file. A file stored in a binary column
is a single part. Valid records are then rebalanced across all tasks, which split and sanitise the cells.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supplymart.functions.charsets import decode, first_charset, has_bom
from supplymart.functions.delimited import (
    get_fields_at,
    has_more_fields,
    is_cut_off,
    join_fields,
    find_header_indices,
    split_fields,
    split_records,
    nullify_missing,
)
from supplymart.functions.text import WHITE_SPACE, sanitize
from supplymart.operators.columns import compute_once
from supplymart.operators.joins import HotKeys, skew_aware_join
from supplymart.operators.sizing import rebalance, spread
from supplymart.operators.versions import earliest_per_key
from supplymart.schemas import FILE_IDENTITY, FILE_POSITION
from supplymart.sources.csv_files import MISSING_TOKENS
from supplymart.sources.landing import filter_csv_files
from supplymart.sources.scratch import materialize
from supplymart.sources.source_files import (
    BLOCK_BYTES,
    UNCLOSED_QUOTE_ERROR,
    read_source_files,
)


@dataclass(frozen=True)
class CleaningRules:
    """Options for parsing landed files.

    A file is decoded with the first of `charsets` that is valid for it. A record with more fields than the header
    fails the file, unless the file name contains one of `tolerant_words`, in which case only that record is skipped.
    """

    charsets: Sequence[str] = ("utf-8", "cp1252", "latin1")
    tolerant_words: Sequence[str] = ("cd1", "dataset")


DEFAULT_RULES = CleaningRules()
# For sources that export from Windows. Every byte is valid latin1, so a UTF-8 file among them is garbled.
WINDOWS_RULES = CleaningRules(charsets=("cp1252", "latin1"))

_KEPT, _EMPTY, _TOO_LONG = 0, 1, 2
_STATUS_BY_COUNT_COLUMN = {
    "rows_bad": _TOO_LONG,
    "rows_dropped": _EMPTY,
    "rows_written": _KEPT,
}
_UNOPENED = "cannot be opened"
_NO_CHARSET = "no charset fits"
_NO_HEADER = "no header"
_RECORDS_PER_CHUNK = 100
_EMPTY_RECORD_CHARACTERS = sorted(set("".join(MISSING_TOKENS) + WHITE_SPACE + ';"'))


def parse_files(files: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Parse the CSV files in a listing or a table of file bytes into one row per `part`. Every file has a part 0.

    Each row has the file's `encoding`, `header` and `failure` (null on success). `kept` holds the part's valid,
    non-empty records, and `kept_before` is the number of such records in earlier parts.
    """
    records = F.col("records")
    statuses = F.col("verdicts")
    classified = compute_once(
        _split_files(filter_csv_files(files), rules.charsets),
        verdicts=F.transform(
            records, lambda record: _classify_record(record, F.size("header"))
        ),
    )
    tolerant_words = F.lit([word.lower() for word in rules.tolerant_words]).cast(
        "array<string>"
    )
    is_tolerant = F.exists(
        tolerant_words, lambda word: F.lower("file_name").contains(word)
    )
    first_too_long = F.col("first_too_long")
    failure = F.coalesce(
        "unreadable",
        F.when(
            ~is_tolerant & (first_too_long > 0),
            F.format_string("record %d has too many fields", first_too_long),
        ),
    )
    valid_records = F.filter(records, lambda _, index: statuses[index] == _KEPT)
    counted = (
        _with_part_counts(classified)
        if "file_bytes" in files.columns
        else _with_file_counts(classified)
    )
    return counted.withColumn("failure", failure).withColumn(
        "kept", F.when(F.col("failure").isNull(), valid_records)
    )


def parse_cleaned_files(files: DataFrame) -> DataFrame:
    """Parse the cleaner's output into `header` and `kept`, keeping every record and raising on unreadable files."""
    read_error = F.raise_error(
        F.concat_ws(
            ": ", F.lit("the cleaned copy is damaged"), "file_name", "unreadable"
        )
    )
    parts = _split_files(files, ["utf-8"])
    return parts.withColumns(
        {
            "kept": F.coalesce("records", read_error),
            "kept_before": F.col("records_before"),
        }
    )


def outcome_columns() -> list[Column]:
    """Return file-level status columns for `parse_files` output. Failed files have a reason and null counts."""
    is_cleaned = F.col("failure").isNull()
    return [
        F.col("encoding"),
        F.when(is_cleaned, "cleaned").otherwise("failed").alias("status"),
        *(
            F.when(is_cleaned, F.col(name)).alias(name)
            for name in _STATUS_BY_COUNT_COLUMN
        ),
        F.col("failure"),
    ]


def cleaned_text() -> Column:
    """Serialise a `parse_files` part as cleaned CSV, one record per line. Part 0 includes the unmodified header."""
    header = F.when(F.col("part") == 0, join_fields(F.col("header")))
    lines = F.transform(
        "kept", lambda record: join_fields(_parse_cells(record, F.size("header")))
    )
    return F.array_join(F.concat(F.array(header), lines, F.array(F.lit(""))), "\n")


def extract_cleaned_records(parsed: DataFrame) -> DataFrame:
    """Return file_id, record_no and `cells` (one sanitised value per header field) for files of any layout."""
    records = _explode_records(
        parsed.withColumn("width", F.size("header")), ["file_id", "width"]
    )
    return records.select(
        "file_id",
        "record_no",
        _parse_cells(F.col("record"), F.col("width")).alias("cells"),
    )


def extract_records_by_header(
    parsed: DataFrame,
    headers: Mapping[str, str],
    required_column: str,
    missing_tokens: Sequence[str] = MISSING_TOKENS,
) -> DataFrame:
    """Extract records, with their FILE_POSITION, from the files that contain `required_column`.

    `headers` maps each output column to its source header, matched regardless of case or position. Duplicate
    headers resolve to the first occurrence, and missing headers yield null. Values are not sanitised.
    """
    header_indices = F.col("places")
    indexed = compute_once(
        parsed, places=find_header_indices(F.col("header"), headers.values())
    )
    matching = indexed.filter(header_indices[list(headers).index(required_column)] >= 0)
    records = compute_once(
        _explode_records(matching, [*FILE_IDENTITY, "places"]),
        fields=split_fields(F.col("record")),
        values=get_fields_at(F.col("fields"), header_indices, missing_tokens),
    )
    values = [F.col("values")[index].alias(name) for index, name in enumerate(headers)]
    return records.select(*FILE_POSITION, *values)


def overlong_records(parsed: DataFrame) -> DataFrame:
    """Return the unsanitised records that have more fields than their header, with the action taken for each."""
    overlong = F.zip_with(
        "records",
        "verdicts",
        lambda record, status: F.when(status == _TOO_LONG, record),
    )
    return (
        parsed.filter(F.array_contains("verdicts", _TOO_LONG))
        .select(
            "file_id",
            "records_before",
            F.size("header").alias("fields_expected"),
            F.when(F.col("failure").isNull(), "skipped")
            .otherwise("file_failed")
            .alias("action"),
            F.posexplode(overlong).alias("position", "record"),
        )
        .filter(F.col("record").isNotNull())
        .select(
            "file_id",
            (F.col("records_before") + F.col("position") + 1).alias("source_record_no"),
            "fields_expected",
            split_fields(F.col("record")).alias("fields"),
            "action",
        )
    )


def detect_encodings(files: DataFrame) -> DataFrame:
    """Detect each file's charset and size, and whether decoding it with WINDOWS_RULES would garble it."""
    content = F.col("file_bytes")
    is_utf8 = F.col("encoding") == "utf-8"
    char_count = F.when(is_utf8, F.length(content.cast("string"))).otherwise(
        F.length(content)
    )
    return files.withColumn("encoding", first_charset(content)).select(
        "file_id",
        "encoding",
        has_bom(content).alias("has_bom"),
        F.length(content).cast("bigint").alias("n_bytes"),
        char_count.cast("bigint").alias("n_chars"),
        is_utf8.alias("garbled"),
    )


def find_duplicate_files(files: DataFrame) -> DataFrame:
    """Find non-empty duplicate files by content hash, pairing each with the earliest landed copy."""
    digests = materialize(
        files.filter(F.length("file_bytes") > 0)
        .withColumn("digest", F.sha2("file_bytes", 256))
        .drop("file_bytes"),
        "digests",
    )
    originals = earliest_per_key(digests, ["digest"], ["landed_at", "file_id"]).select(
        "digest",
        F.col("file_id").alias("original_id"),
        F.col("file_name").alias("original_name"),
    )
    duplicates = skew_aware_join(digests, originals, "digest").filter(
        F.col("file_id") != F.col("original_id")
    )
    return duplicates.select("file_id", "file_name", "original_id", "original_name")


def _split_files(files: DataFrame, charsets: Sequence[str]) -> DataFrame:
    """Return each `part` with `encoding` and either `header`, `records`, `records_before` or an `unreadable` reason."""
    if "file_bytes" not in files.columns:
        return _split_listed_files(files, charsets)
    parsed = _split_binary_files(spread(files, "file_id"), charsets)
    return parsed.withColumns(
        {"part": F.lit(0), "records_before": F.lit(0).cast("bigint")}
    )


def _split_listed_files(listing: DataFrame, charsets: Sequence[str]) -> DataFrame:
    """Split files, keyed by path, into a header part 0 and one part for the records starting in each block."""
    keyed = listing.select(
        *FILE_IDENTITY, "length", "path", F.xxhash64("path").alias("key")
    )
    source = read_source_files(
        keyed.withColumn("file_id", F.col("key")),
        charsets,
        BLOCK_BYTES,
        bom_as_text=True,
    )
    records = source.records.withColumnRenamed("file_id", "key").withColumn(
        "part", F.col("block") + 1
    )
    file_metadata = source.files.withColumnRenamed("file_id", "key").drop(
        *FILE_IDENTITY
    )
    record_counts = records.groupBy("key").agg((F.count("*") - 1).alias("found"))
    read_error = (
        F.when(F.col("failure").isin(_UNOPENED, UNCLOSED_QUOTE_ERROR), F.col("failure"))
        .when(F.col("encoding").isNull(), _NO_CHARSET)
        .when(F.col("records") < 0, _NO_HEADER)
        .when(~F.col("records").eqNullSafe(F.col("found")), "changed while it was read")
    )
    files = keyed.join(file_metadata, "key").join(record_counts, "key", "left")
    files = materialize(
        files.select(
            *keyed.columns, "encoding", "header", read_error.alias("unreadable")
        ),
        "files",
    )

    blocks = (
        rebalance(records.filter(F.col("record_no") > 0), "key", "part")
        .groupBy("key", "part")
        .agg(
            (F.min("record_no") - 1).alias("records_before"),
            F.sort_array(F.collect_list(F.struct("record_no", "record")))[
                "record"
            ].alias("records"),
        )
    )
    is_readable = F.col("unreadable").isNull()
    no_records = F.when(is_readable, F.array().cast("array<string>"))
    header_parts = files.withColumns(
        {"part": F.lit(0), "records_before": F.lit(0), "records": no_records}
    )
    data_parts = skew_aware_join(
        blocks,
        files.filter(is_readable),
        "key",
        hot_keys=HotKeys(records, "key"),
        salt_by=["part"],
    )
    return header_parts.unionByName(data_parts).drop("key")


def _split_binary_files(files: DataFrame, charsets: Sequence[str]) -> DataFrame:
    content = F.col("file_bytes")
    lines = F.col("lines")
    read_error = (
        F.when(content.isNull(), _UNOPENED)
        .when(F.col("encoding").isNull(), _NO_CHARSET)
        .when(F.size(lines) == 0, _NO_HEADER)
        .when(is_cut_off(F.element_at(lines, -1)), UNCLOSED_QUOTE_ERROR)
    )
    is_readable = F.col("unreadable").isNull()
    return compute_once(
        files,
        encoding=first_charset(content, charsets),
        lines=split_records(decode(content, F.col("encoding"))),
        unreadable=read_error,
        header=F.when(is_readable, split_fields(F.get(lines, 0))),
    ).withColumn("records", F.when(is_readable, F.slice(lines, 2, F.size(lines))))


def _with_part_counts(parts: DataFrame) -> DataFrame:
    """Add counts by status, `kept_before` and the record number `first_too_long`, treating each part as a file."""
    position = F.array_position("verdicts", _TOO_LONG)
    counts = {
        name: F.size("verdicts") - F.size(F.array_remove("verdicts", status))
        for name, status in _STATUS_BY_COUNT_COLUMN.items()
    }
    return parts.withColumns(
        {
            **{name: count.cast("bigint") for name, count in counts.items()},
            "kept_before": F.lit(0).cast("bigint"),
            "first_too_long": F.when(position > 0, F.col("records_before") + position),
        }
    )


def _with_file_counts(parts: DataFrame) -> DataFrame:
    """Add the `_with_part_counts` columns across all parts of a file. Only the counts are shuffled for the window."""
    parts = materialize(parts, "parts")
    file_window = Window.partitionBy("path")
    counts = _with_part_counts(parts).select(
        "path",
        "part",
        *(
            F.sum(name).over(file_window).alias(name)
            for name in _STATUS_BY_COUNT_COLUMN
        ),
        (
            F.sum("rows_written").over(file_window.orderBy("part"))
            - F.col("rows_written")
        ).alias("kept_before"),
        F.min("first_too_long").over(file_window).alias("first_too_long"),
    )
    join_keys = ["path", "part"]
    return skew_aware_join(
        spread(parts, *join_keys),
        materialize(counts, "tallies"),
        join_keys,
        hot_keys=(),
    )


def _classify_record(record: Column, field_count: Column) -> Column:
    # The regex identifies almost every non-empty record from its first characters, which avoids splitting it into cells.
    empty_chars = "".join(
        f"\\u{ord(character):04x}" for character in _EMPTY_RECORD_CHARACTERS
    )
    all_null_or_all_blank = F.array_distinct(_parse_cells(record, field_count)).isin(
        F.array(F.lit(None)), F.array(F.lit(""))
    )
    return (
        F.when(has_more_fields(record, field_count), _TOO_LONG)
        .when(~record.rlike(f"[^{empty_chars}]") & all_null_or_all_blank, _EMPTY)
        .otherwise(_KEPT)
    )


def _parse_cells(record: Column, field_count: Column) -> Column:
    """Return sanitised fields, padded with nulls. Missing-value tokens are matched first, so ' NA' yields 'NA'."""
    cells = F.transform(
        split_fields(record),
        lambda field: sanitize(nullify_missing(field, MISSING_TOKENS)),
    )
    return F.slice(
        F.concat(cells, F.array_repeat(F.lit(None).cast("string"), field_count)),
        1,
        field_count,
    )


def _explode_records(parsed: DataFrame, columns: list[str]) -> DataFrame:
    records = parsed.select(
        *columns, "kept_before", F.posexplode("kept").alias("position", "record")
    )
    records = records.select(
        *columns,
        (F.col("kept_before") + F.col("position") + 1).alias("record_no"),
        "record",
    )
    return rebalance(
        records, "file_id", F.floor((F.col("record_no") - 1) / _RECORDS_PER_CHUNK)
    )
