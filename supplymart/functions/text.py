"""Cleaning and normalization of manually entered text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property. By default, Spark's `trim` removes only ASCII spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Fast path: single-line text that starts and ends with a visible ASCII character needs no cleaning. This covers nearly
# all values, and checking two bytes is much cheaper than stripping. Written as SQL so that building the predicate
# takes a single call for each of the 30 columns.
_IS_CLEAN_SQL = """
    {text} >= '!' AND {text} < '~' AND NOT contains({text}, char(13)) AND NOT contains({text}, char(10))
    AND substring(binary({text}), -1) >= binary('!') AND substring(binary({text}), -1) < binary('~')
"""


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def is_blank(text: Column) -> Column:
    """Check whether the text is empty or contains only whitespace."""
    return F.ltrim(text, F.lit(WHITE_SPACE)) == ""


def sanitize(text: Column) -> Column:
    """Strip the text and replace each remaining CR and LF with a space."""
    space = F.lit(" ")
    return F.replace(F.replace(strip(text), F.lit("\r"), space), F.lit("\n"), space)


def clean(column_name: str) -> Column:
    """Sanitize the named column, converting blank values to null."""
    text = F.col(f"`{column_name}`")
    return F.when(F.expr(_IS_CLEAN_SQL.format(text=f"`{column_name}`")), text).when(
        ~is_blank(text), sanitize(text)
    )


def normalize_label(text: Column) -> Column:
    """Strip and uppercase a location name for reporting."""
    return F.upper(strip(text))


def business_key(*parts: Column, separator: str = "_") -> Column:
    """Build a composite key. Null parts keep their separator, so (a, null, b) and (a, b, null) do not collide."""
    return F.concat_ws(separator, *(F.coalesce(part, F.lit("")) for part in parts))
