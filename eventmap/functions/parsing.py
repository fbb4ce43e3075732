"""Field access and strict text-to-value parsing for export lines.

Every parser returns NULL for text it cannot read and never raises, so a bad
value in one line cannot fail a job (ANSI mode included).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventmap.functions.geometry import is_finite

# The patterns end in \z: a $ would let a final carriage return or line feed pass.
# An optional sign and digits.
INT_PATTERN = r"^[+-]?[0-9]+\z"
# An optional sign and a decimal number without exponent: 12, 12., 12.5, .5
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"
# Eight digits, yyyyMMdd.
DATE_PATTERN = r"^[0-9]{8}\z"


def split_fields(line: Column | str) -> Column:
    """Split a line at every tab; empty pieces (also trailing ones) are kept."""
    line = F.col(line) if isinstance(line, str) else line
    return F.split(line, "\t", -1)


def raw_field(fields: Column, n: int) -> Column:
    """Field n (from 1) exactly as in the line; NULL when the line is shorter."""
    return F.get(fields, n - 1)


def field(fields: Column, n: int) -> Column:
    """Field n (from 1), trimmed of spaces; empty and missing give NULL."""
    return F.nullif(F.trim(raw_field(fields, n)), F.lit(""))


def parse_int(text: Column) -> Column:
    """A 32-bit int from sign-and-digits text; NULL if malformed or out of range.

    The cast alone would also accept text with control characters around it.
    """
    return F.when(text.rlike(INT_PATTERN), text.try_cast("int"))


def parse_decimal(text: Column) -> Column:
    """A finite double from plain decimal text; NULL otherwise (NaN, 1e3, abc)."""
    v = F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
    return F.when(is_finite(v), v)


def parse_day(text: Column) -> Column:
    """Midnight (zone-free) of a real calendar date written yyyyMMdd; else NULL."""
    d = F.when(text.rlike(DATE_PATTERN), F.try_to_date(text, "yyyyMMdd"))
    return d.cast("timestamp_ntz")


def int_ok(text: Column) -> Column:
    """An int field passes when empty or readable."""
    return text.isNull() | parse_int(text).isNotNull()


def decimal_ok(text: Column) -> Column:
    return text.isNull() | parse_decimal(text).isNotNull()


def file_day_of(file_name: Column | str) -> Column:
    """The date named by the first eight characters (yyyyMMdd) of a file name."""
    name = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.try_to_date(F.substring(name, 1, 8), "yyyyMMdd")
