"""Column expressions that parse the raw line-oriented export files.

Lines arrive as rows ``(file_name, line_no, line)``.  Parsing stays in
built-in expressions; malformed values either drop a line or fail the job,
as each format requires.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters of code 0..32 (controls and space) are stripped around a count.
_EDGE_BLANKS = r"^[\x00-\x20]+|[\x00-\x20]+$"
# A base-10 integer with an optional sign.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_control(c: str | Column) -> Column:
    """Remove leading and trailing characters of code <= 32."""
    return F.regexp_replace(_col(c), _EDGE_BLANKS, "")


def try_long(c: str | Column) -> Column:
    """Null unless the text is a base-10 integer that fits 64 bits."""
    text = _col(c)
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def strict_long(c: str | Column, what: str) -> Column:
    """A base-10 64-bit integer; any other text fails the job with a message."""
    text = _col(c)
    value = try_long(text)
    return F.when(value.isNull(), F.raise_error(F.concat(F.lit(f"bad {what}: "), F.coalesce(text, F.lit("<missing>"))))) \
        .otherwise(value).cast("bigint")


def strict_int(c: str | Column, what: str) -> Column:
    """A base-10 32-bit integer; any other text fails the job with a message."""
    text = _col(c)
    value = F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))
    return F.when(value.isNull(), F.raise_error(F.concat(F.lit(f"bad {what}: "), F.coalesce(text, F.lit("<missing>"))))) \
        .otherwise(value).cast("bigint")


def fields(line: str | Column, separators: str) -> Column:
    """Non-empty fields of a line split on runs of the given separator characters."""
    return F.regexp_extract_all(_col(line), F.lit(f"[^{separators}]+"), 0)
