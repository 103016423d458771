"""Pure-Python reference cleaner, built on the csv module and used to verify the Spark expressions."""

import csv
import io
from dataclasses import dataclass, field

from supplymart.sources.csv_files import MISSING_TOKENS

_EOF_SENTINEL = "\0end of file"


@dataclass
class CleanResult:
    encoding: str
    failed: bool = True
    header: list[str] = field(default_factory=list)
    kept: list[list[str | None]] = field(default_factory=list)
    dropped: int = 0
    overlong: dict[int, list[str]] = field(default_factory=dict)


def detect_charset(content: bytes, charsets) -> str | None:
    return next(
        (
            charset
            for charset in charsets
            if content.decode(charset, "ignore").encode(charset) == content
        ),
        None,
    )


def split(text: str) -> list[list[str]] | None:
    """The records of a text; None if it ends inside quotes, in which case a line added at the end is swallowed."""
    lines = io.StringIO(f"{text}\n{_EOF_SENTINEL}", newline="").readlines()
    reader = csv.reader(lines, delimiter=";")
    records = [record for record in reader if lines[reader.line_num - 1].strip(" \r\n")]
    return records[:-1] if records[-1] == [_EOF_SENTINEL] else None


def clean(file_name: str, content: bytes, charsets) -> CleanResult:
    result = CleanResult(detect_charset(content, charsets))
    records = split(
        content.decode("utf-8-sig" if result.encoding == "utf-8" else result.encoding)
    )
    if not records:
        return result
    result.header = records[0]
    for record_number, record in enumerate(records[1:], start=1):
        cells = [
            (
                None
                if value in MISSING_TOKENS
                else value.translate({10: " ", 13: " "}).strip()
            )
            for value in record
        ]
        cells += [None] * (len(result.header) - len(cells))
        if len(record) > len(result.header):
            result.overlong[record_number] = record
        elif set(cells) in ({None}, {""}):
            result.dropped += 1
        else:
            result.kept.append(cells)
    result.failed = (
        bool(result.overlong)
        and "cd1" not in file_name.lower()
        and "dataset" not in file_name.lower()
    )
    return result
