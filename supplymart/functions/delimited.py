"""Column expressions for parsing `;`-delimited text into records and fields.

Spark's CSV reader uses one charset and one header for all files in a scan, cannot distinguish records with too many
fields from those with too few, and does not report truncated files. Landing files need all of these, so they are
parsed with expressions instead.

A field that starts with a double quote extends to the closing quote and may contain delimiters, line breaks and
escaped (doubled) quotes. Elsewhere a quote is a literal character. Possessive quantifiers keep matching linear and
avoid stack overflows on long fields.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^;\r\n]*+'
_LENIENT_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN})?+[^;\r\n]*+'


def split_records(text: Column) -> Column:
    """Split file content into records, including the header. Empty and space-only lines are skipped."""
    lines = F.regexp_extract_all(
        text,
        F.lit(rf"(?=[^\r\n]){_LENIENT_FIELD_PATTERN}(?:;{_LENIENT_FIELD_PATTERN})*+"),
        0,
    )
    return F.filter(lines, lambda line: F.ltrim(line) != "")


def is_cut_off(record: Column) -> Column:
    """Whether the record ends inside quotes, which only the last one of a file can."""
    return ~record.rlike(rf"\A{_FIELD_PATTERN}(?:;{_FIELD_PATTERN})*+\z")


def count_fields(record: Column) -> Column:
    """Count the fields in a record without parsing their values."""
    outside_quotes = F.regexp_replace(
        record, rf'"(?<![^;]"){_QUOTED_CONTENT_PATTERN}"', ""
    )
    return F.size(F.split(outside_quotes, ";"))


def has_more_fields(record: Column, max_fields: Column) -> Column:
    """Check for more than `max_fields` fields. Counting delimiters first lets most records skip quote parsing."""
    delimiter_count = F.octet_length(record) - F.octet_length(
        F.replace(record, F.lit(";"))
    )
    return (delimiter_count >= max_fields) & (count_fields(record) > max_fields)


def split_fields(record: Column) -> Column:
    """Split a record into unquoted fields. Empty fields are returned as ''."""
    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(";")), F.lit(rf"\G({_FIELD_PATTERN});"), 1
    )
    return F.when(record.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(record, ";")
    )


def find_header_indices(header: Column, names: Iterable[str]) -> Column:
    """Return the zero-based index of each name's first case-insensitive match in the header, or -1 if absent."""
    target_names = F.lit([name.lower() for name in names]).cast("array<string>")
    lowercase_header = F.transform(header, lambda name: F.lower(name))
    return F.transform(
        target_names,
        lambda name: F.array_position(lowercase_header, name).cast("int") - 1,
    )


def nullify_missing(field: Column, missing_tokens: Sequence[str]) -> Column:
    """Replace values listed in `missing_tokens` with null."""
    return F.when(~field.isin(*missing_tokens), field)


def get_fields_at(
    fields: Column, indices: Column, missing_tokens: Sequence[str]
) -> Column:
    """Select fields by the indices from `find_header_indices`. Absent fields and `missing_tokens` become null."""
    return F.transform(
        indices, lambda index: nullify_missing(F.get(fields, index), missing_tokens)
    )


def join_fields(fields: Column) -> Column:
    """Join an array of fields into a record, quoting only where needed. Nulls become empty fields."""
    return F.array_join(F.transform(fields, _quote), ";", "")


def _unquote(field: Column) -> Column:
    quoted_content = F.regexp_extract(field, rf'\A"({_QUOTED_CONTENT_PATTERN})"', 1)
    suffix = F.regexp_replace(field, rf'\A"{_QUOTED_CONTENT_PATTERN}"', "")
    unquoted = F.concat(F.replace(quoted_content, F.lit('""'), F.lit('"')), suffix)
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def _quote(field: Column) -> Column:
    quoted = F.concat(F.lit('"'), F.replace(field, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(field.rlike(r'[;"\r\n]'), quoted).otherwise(field)
