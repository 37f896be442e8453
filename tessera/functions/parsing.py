"""Validation and conversion expressions for raw text fields.

All helpers build Catalyst expressions, so parsing stays inside whole-stage
code generation; nothing here runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A base-10 integer with an optional sign and no blanks; \z so that a
# trailing line break does not pass.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# A decimal number such as 12, -0.5, 3. or .25 (no exponent).
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# An optional minus sign, digits, and a point only before further digits.
PLAIN_NUMBER_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
# A decimal number with blanks allowed around the number.
PADDED_DECIMAL_PATTERN = r"^[ \t]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)[ \t]*\z"
# Leading or trailing characters at or below U+0020 (what Java's trim removes).
CONTROL_EDGES_PATTERN = r"^[\x00-\x20]+|[\x00-\x20]+\z"
# ASCII punctuation: !"#$%&'()*+,-./:;<=>?@[\]^_`{|}~
PUNCT_PATTERN = r"\p{Punct}"


def int64(c: Column) -> Column:
    """The field as BIGINT when it is a base-10 integer that fits 64 bits, else null."""
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("bigint"))


def is_int64(c: Column) -> Column:
    return int64(c).isNotNull()


def strip_control(c: Column) -> Column:
    """Remove leading and trailing characters at or below U+0020."""
    return F.regexp_replace(c, CONTROL_EDGES_PATTERN, "")


def drop_trailing_empty_fields(c: Column, sep: str) -> Column:
    """Drop empty fields at the end of a delimited line (as Java's String.split does)."""
    return F.regexp_replace(c, f"(?:{sep})+\\z", "")


def all_match(arr: Column, pattern: str) -> Column:
    """True when every element of a string array matches ``pattern``."""
    return F.forall(arr, lambda x: x.rlike(pattern))


def to_doubles(arr: Column) -> Column:
    """Cast every element of a string array to double (blanks around numbers allowed)."""
    return F.transform(arr, lambda x: F.trim(x).cast("double"))


def whitespace_fields(line: Column) -> Column:
    """Fields of a line separated by runs of ASCII white space, ignoring white space at either end."""
    return F.split(F.regexp_replace(line, r"^[ \t-\r]+|[ \t-\r]+\z", ""), r"[ \t-\r]+")


def number_characters(arr: Column) -> Column:
    """Each field with only its digits, points and minus signs, so that "$42,666" becomes "42666"."""
    return F.transform(arr, lambda x: F.regexp_replace(x, r"[^0-9.\-]", ""))
