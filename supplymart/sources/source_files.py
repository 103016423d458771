"""Read raw CSV files of any size, with per-file charset detection and multiline quoted fields.

Spark's reader can split a file across tasks or allow quoted line breaks, but not both. This reader splits files into
blocks at line boundaries, so a block starts either between records or inside quotes. The first pass summarizes each
block for both cases. A file's ordered summaries determine each block's quote state and record offset, and which
charset is valid for the whole file. The second pass splits the records and reassembles only those that span blocks.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supplymart.errors import JobError, RejectedRows
from supplymart.functions.charsets import (
    CHARSETS,
    decode,
    is_valid_in_charset,
    has_bom,
    strip_bom,
)
from supplymart.functions.delimited import (
    get_fields_at,
    has_more_fields,
    is_cut_off,
    find_header_indices,
    split_fields,
    split_records,
)
from supplymart.operators.columns import compute_once
from supplymart.operators.joins import skew_aware_join
from supplymart.operators.sizing import spread
from supplymart.schemas import FILE_IDENTITY, FILE_POSITION
from supplymart.sources.csv_files import MISSING_TOKENS
from supplymart.sources.landing import fetch_blocks, split_into_blocks
from supplymart.sources.scratch import materialize

BLOCK_BYTES = 8 * 2**20
MAX_COLUMNS = 2000
UNCLOSED_QUOTE_ERROR = "ends inside quotes"


@dataclass(frozen=True)
class SourceFiles:
    """File-level metadata and raw records for a set of CSV files.

    `files` has each file's FILE_IDENTITY, `encoding`, `header`, number of `records` and `failure` (null if valid).
    `records` has file_id, `record_no` (0 for the header), the raw `record` text and the `block` it starts in.
    """

    files: DataFrame
    records: DataFrame

    def failing_with(self, failure_reason: Column) -> "SourceFiles":
        """Return a copy that marks files as failed where `failure_reason` is not null, keeping existing failures."""
        return replace(
            self,
            files=self.files.withColumn(
                "failure", F.coalesce("failure", failure_reason)
            ),
        )

    def failures(self) -> DataFrame:
        """Return the failed files and their failure reasons."""
        return self.files.filter(F.col("failure").isNotNull()).select(
            *FILE_IDENTITY, "failure"
        )

    def headers(self) -> list[str]:
        """Return the header names of valid files, deduplicated case-insensitively and ordered by earliest position."""
        headers_df = self._sound_files().select(
            F.posexplode("header").alias("place", "name")
        )
        occurrences = (
            headers_df.groupBy(F.lower("name"))
            .agg(F.min(F.struct("place", "name")))
            .limit(MAX_COLUMNS + 1)
            .collect()
        )
        if len(occurrences) > MAX_COLUMNS:
            raise JobError(f"the files have more than {MAX_COLUMNS} different columns")
        return [name for _, name in sorted(occurrence for _, occurrence in occurrences)]

    def cells(
        self,
        headers: Mapping[str, str],
        missing_tokens: Sequence[str] = MISSING_TOKENS,
        **file_columns: Column,
    ) -> DataFrame:
        """Return each data record of the valid files with its FILE_POSITION, raw `record`, `too_long` and field values.

        `headers` maps each output column to its source header, matched case-insensitively. Duplicate headers resolve
        to the first match, and missing headers yield null. Values are unquoted but otherwise unchanged.
        `file_columns` are additional columns computed from `files`.
        """
        layout = {
            "width": F.size("header"),
            "places": find_header_indices(F.col("header"), headers.values()),
        }
        files_df = (
            self._sound_files()
            .withColumns(layout | file_columns)
            .select(*FILE_IDENTITY, *layout, *file_columns)
        )
        records_df = spread(
            self.records.filter(F.col("record_no") > 0), "file_id", "record_no"
        )
        records_df = compute_once(
            skew_aware_join(records_df, files_df, "file_id", salt_by=["record_no"]),
            fields=split_fields(F.col("record")),
            values=get_fields_at(F.col("fields"), F.col("places"), missing_tokens),
        )
        too_long = has_more_fields(F.col("record"), F.col("width")).alias("too_long")
        values = [
            F.col("values")[index].alias(name) for index, name in enumerate(headers)
        ]
        return records_df.select(
            *FILE_POSITION, "record", too_long, *values, *file_columns
        )

    def overlong_records(self) -> DataFrame:
        """Return FILE_POSITION and `record` for records in valid files that have more fields than their header."""
        files_df = self._sound_files().select(
            *FILE_IDENTITY, F.size("header").alias("width")
        )
        records_df = skew_aware_join(
            self.records, files_df, "file_id", salt_by=["record_no"]
        )
        return records_df.filter(
            has_more_fields(F.col("record"), F.col("width"))
        ).select(*FILE_POSITION, "record")

    def require_well_formed(self) -> None:
        """Stop if a file ends inside quotes or a record has too many fields."""
        if (
            truncated_file := self.failures()
            .filter(F.col("failure") == UNCLOSED_QUOTE_ERROR)
            .first()
        ):
            raise RejectedRows(f"{truncated_file.file_name} {UNCLOSED_QUOTE_ERROR}")
        if bad_record := self.overlong_records().first():
            raise RejectedRows(
                f"record {bad_record.record_no} of {bad_record.file_name} has more fields than its header"
            )

    def _sound_files(self) -> DataFrame:
        return self.files.filter(F.col("failure").isNull())


def read_source_files(
    files_df: DataFrame,
    charsets: Sequence[str] = CHARSETS,
    block_bytes: int = BLOCK_BYTES,
    bom_as_text: bool = False,
) -> SourceFiles:
    """Split files into records, decoding each with the first of `charsets` that is valid for the whole file.

    `files_df` is a file listing, or a DataFrame with `file_bytes`, in which case each file is a single block. A UTF-8
    byte order mark is stripped; with `bom_as_text`, it is kept as three characters in files with another charset.
    """
    if "file_bytes" in files_df.columns:
        contents_df = spread(files_df, "file_id").withColumn("block", F.lit(0))
        blocks_df = materialize(
            _resolve_block_states(
                _summarize_blocks(contents_df, charsets, bom_as_text), charsets
            ),
            "blocks",
        )
        valid_df = contents_df.select("file_id", "file_bytes").join(
            blocks_df.filter(F.col("failure").isNull()), "file_id"
        )
    else:
        contents_df = fetch_blocks(
            split_into_blocks(files_df, block_bytes), block_bytes
        )
        blocks_df = materialize(
            _resolve_block_states(
                _summarize_blocks(contents_df, charsets, bom_as_text), charsets
            ),
            "blocks",
        )
        valid_df = fetch_blocks(
            blocks_df.filter(F.col("failure").isNull()), block_bytes
        )

    split_df = materialize(_split_block_records(valid_df), "records")
    full_record = F.array_join(
        F.sort_array(F.collect_list(F.struct("block", "record")))["record"], ""
    )
    grouped_fragments = split_df.filter("is_part").groupBy("file_id", "record_no")
    reassembled_df = grouped_fragments.agg(
        full_record.alias("record"), F.min("block").alias("block")
    )
    records_df = (
        split_df.filter(~F.col("is_part"))
        .select(*reassembled_df.columns)
        .union(materialize(reassembled_df, "records"))
    )

    headers_df = records_df.filter(F.col("record_no") == 0).select(
        "file_id", split_fields(F.col("record")).alias("header")
    )
    metadata_df = blocks_df.filter(F.col("block") == 0).select(
        *FILE_IDENTITY, "encoding", "records", "failure"
    )
    return SourceFiles(
        materialize(metadata_df.join(headers_df, "file_id", "left"), "files"),
        records_df,
    )


def missing_columns_error(required_columns: Sequence[str]) -> Column:
    """Build a failure reason for `SourceFiles.failing_with` listing a file's missing columns (case-insensitive)."""
    expected = F.lit([name.lower() for name in required_columns]).cast("array<string>")
    missing = F.array_except(
        expected, F.transform("header", lambda name: F.lower(name))
    )
    return F.when(
        F.size(missing) > 0,
        F.concat(F.lit("lacks the columns "), F.array_join(missing, ", ")),
    )


def _prepend_open_quote(inside_quotes: Column, keeps_bom: Column) -> Column:
    """Prefix a block's bytes with a quote if they continue a quoted field, or with a newline otherwise."""
    prefix = F.when(inside_quotes, F.lit(b'"')).otherwise(F.lit(b"\n"))
    content = F.col("file_bytes")
    return F.concat(
        prefix,
        F.when((F.col("block") > 0) | keeps_bom, content).otherwise(strip_bom(content)),
    )


def _summarize_blocks(
    blocks_df: DataFrame, charsets: Sequence[str], bom_as_text: bool
) -> DataFrame:
    """Replace each block's bytes with charset validity flags and a summary for each possible starting quote state."""

    def summarize(inside_quotes: bool, keeps_bom: bool = False) -> Column:
        # Quotes, delimiters and line endings are the same bytes in all supported charsets.
        parsed = F.array(
            split_records(
                decode(
                    _prepend_open_quote(F.lit(inside_quotes), F.lit(keeps_bom)),
                    F.lit("latin1"),
                )
            )
        )
        return F.transform(
            parsed,
            lambda records: F.struct(
                (F.size(records) - int(inside_quotes)).alias("begun"),
                F.coalesce(
                    is_cut_off(F.try_element_at(records, F.lit(-1))), F.lit(False)
                ).alias("ends_inside"),
            ),
        )[0]

    may_keep_bom = (
        F.lit(bom_as_text) & (F.col("block") == 0) & has_bom(F.col("file_bytes"))
    )
    return blocks_df.withColumns(
        {
            "is_lost": F.col("file_bytes").isNull(),
            "fits": F.array(
                *(
                    is_valid_in_charset(F.col("file_bytes"), charset)
                    for charset in charsets
                )
            ),
            "if_outside": summarize(False),
            "if_inside": F.when(F.col("block") > 0, summarize(True)),
            "if_bom_stays": F.when(may_keep_bom, summarize(False, keeps_bom=True)),
        }
    ).drop("file_bytes")


def _resolve_block_states(
    summaries_df: DataFrame, charsets: Sequence[str]
) -> DataFrame:
    """Add each block's starting and ending quote state, its record offset (`before`) and file-level metadata.

    A block either sets the quote state regardless of its starting state, preserves it, or toggles it. The ending state
    is therefore that of the last block to set it, inverted once for each toggling block since.
    """
    file_window = Window.partitionBy("file_id")
    running_window = file_window.orderBy("block")
    end_if_outside = F.col("if_outside.ends_inside")
    end_if_inside = F.coalesce("if_inside.ends_inside", end_if_outside)
    records_started = F.when(
        F.col("begins_inside"), F.col("if_inside.begun")
    ).otherwise(F.col("if_outside.begun"))
    valid_charsets = (
        F.when(F.bool_and(F.col("fits")[index]).over(file_window), name)
        for index, name in enumerate(charsets)
    )
    failure_reason = (
        F.when(F.bool_or("is_lost").over(file_window), "cannot be opened")
        .when(F.col("encoding").isNull(), f"is not {' or '.join(charsets)} text")
        .when(F.col("records") < 0, "has no header")
        .when(F.max_by("ends_inside", "block").over(file_window), UNCLOSED_QUOTE_ERROR)
    )
    return (
        summaries_df.withColumn("encoding", F.coalesce(*valid_charsets))
        .withColumn(
            "keeps_bom",
            F.col("if_bom_stays").isNotNull() & (F.col("encoding") != "utf-8"),
        )
        .withColumn(
            "if_outside",
            F.when(F.col("keeps_bom"), F.col("if_bom_stays")).otherwise(
                F.col("if_outside")
            ),
        )
        .withColumn(
            "turned",
            F.count_if(end_if_outside & ~end_if_inside).over(running_window) % 2 == 1,
        )
        .withColumn(
            "fixed",
            F.last(
                F.when(
                    end_if_outside == end_if_inside, end_if_outside != F.col("turned")
                ),
                True,
            ).over(running_window),
        )
        .withColumn("ends_inside", F.col("fixed") != F.col("turned"))
        .withColumn(
            "begins_inside", F.lag("ends_inside", default=False).over(running_window)
        )
        .withColumns(
            {
                "before": F.sum(records_started).over(running_window) - records_started,
                "records": F.sum(records_started).over(file_window) - 1,
            }
        )
        .withColumn("failure", failure_reason)
        .drop(
            "is_lost",
            "fits",
            "if_outside",
            "if_inside",
            "if_bom_stays",
            "turned",
            "fixed",
        )
    )


def _split_block_records(blocks_df: DataFrame) -> DataFrame:
    """Split each block into numbered records, flagging fragments of records that span blocks with `is_part`."""
    content = _prepend_open_quote(F.col("begins_inside"), F.col("keeps_bom"))
    lines_df = compute_once(
        blocks_df, lines=split_records(decode(content, F.col("encoding")))
    )
    exploded_df = lines_df.select(
        "file_id",
        "block",
        "begins_inside",
        "ends_inside",
        "before",
        F.size("lines").alias("count"),
        F.posexplode("lines").alias("place", "line"),
    )
    is_continuation = F.col("begins_inside") & (F.col("place") == 0)
    return exploded_df.select(
        "file_id",
        "block",
        (F.col("before") + F.col("place") - F.col("begins_inside").cast("int")).alias(
            "record_no"
        ),
        F.when(is_continuation, F.substr("line", F.lit(2)))
        .otherwise(F.col("line"))
        .alias("record"),
        (
            is_continuation
            | F.col("ends_inside") & (F.col("place") == F.col("count") - 1)
        ).alias("is_part"),
    )
