"""Charset detection and decoding for binary file content.

Spark supports only a few charsets unless a legacy setting is enabled, and cp1252 is not among them. It differs from
latin1 in only 32 byte values, so it is decoded as latin1 and those characters are then remapped.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

CHARSETS = ("ascii", "utf-8", "cp1252", "latin1")

_BOM = b"\xef\xbb\xbf"
_CP1252 = {
    chr(code): bytes([code]).decode("cp1252", "ignore") for code in range(0x80, 0xA0)
}
_CP1252_ASSIGNED = "".join(byte for byte, character in _CP1252.items() if character)
_CP1252_UNASSIGNED = [ord(byte) for byte, character in _CP1252.items() if not character]


def _decode_latin1(content: Column) -> Column:
    return F.decode(content, "ISO-8859-1")


def _decode_cp1252(content: Column) -> Column:
    # Replacing the few characters that occur is several times faster than translating every character of the text.
    text = _decode_latin1(content)
    replacements = "".join(_CP1252.values())
    control_chars = F.array_distinct(
        F.regexp_extract_all(text, F.lit("[\x80-\x9f]"), 0)
    )
    return F.aggregate(
        control_chars,
        text,
        lambda acc, char: F.replace(
            acc, char, F.translate(char, _CP1252_ASSIGNED, replacements)
        ),
    )


def has_bom(content: Column) -> Column:
    """Check whether the content starts with the UTF-8 byte order mark (BOM)."""
    return F.substring(content, 1, len(_BOM)) == F.lit(_BOM)


def strip_bom(content: Column) -> Column:
    """Remove the leading UTF-8 BOM, if present."""
    return F.when(has_bom(content), F.substr(content, F.lit(len(_BOM) + 1))).otherwise(
        content
    )


def is_valid_in_charset(content: Column, charset: str) -> Column:
    """Check whether all bytes are valid in the given charset."""
    match charset:
        case "ascii":
            return F.octet_length(_decode_latin1(content)) == F.octet_length(content)
        case "utf-8":
            return F.is_valid_utf8(content.cast("string"))
        case "cp1252":
            return ~F.greatest(
                *(
                    F.contains(content, F.lit(bytes([code])))
                    for code in _CP1252_UNASSIGNED
                )
            )
        case "latin1":
            return F.lit(True)
    raise ValueError(
        f"unknown charset {charset!r}; expected one of {', '.join(CHARSETS)}"
    )


def first_charset(content: Column, charsets: Sequence[str] = CHARSETS) -> Column:
    """Return the name of the first charset that can decode the content, or null if none can."""
    return F.coalesce(
        *(
            F.when(is_valid_in_charset(content, charset), charset)
            for charset in charsets
        )
    )


def decode(content: Column, charset: Column) -> Column:
    """Decode the content using the charset named in the `charset` column, stripping the BOM for UTF-8."""
    return (
        F.when(charset.isin("ascii", "utf-8"), strip_bom(content).cast("string"))
        .when(charset == "cp1252", _decode_cp1252(content))
        .when(charset == "latin1", _decode_latin1(content))
    )
