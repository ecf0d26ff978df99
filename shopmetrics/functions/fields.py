"""CSV field splitting and strict numeric parsing.

Spark's casts alone are too lenient for input validation: they trim whitespace and
accept strings such as ``1.5d``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = "[+-]?[0-9]+"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_NON_FINITE_PATTERN = "NaN|[+-]?Inf(?:inity)?"

# Possessive quantifiers prevent backtracking, keeping match time linear in the field length.
_QUOTED_PATTERN = '"[^"]*+(?:""[^"]*+)*+"'


def _matches(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_integer(text: Column) -> Column:
    """Parse optionally signed digits as a 64-bit integer, or return null if invalid."""
    return F.when(_matches(text, INTEGER_PATTERN), text.try_cast("bigint"))


def parse_decimal(text: Column, allow_non_finite: bool = False) -> Column:
    """Parse a decimal number as a double, or return null if invalid. NaN and infinity require ``allow_non_finite``."""
    pattern = (
        f"{DECIMAL_PATTERN}|{_NON_FINITE_PATTERN}"
        if allow_non_finite
        else DECIMAL_PATTERN
    )
    return F.when(_matches(text, pattern), text.try_cast("double"))


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or contains only whitespace."""
    return _matches(line, r"\s*")


def has_balanced_quotes(line: Column) -> Column:
    """Check whether a line contains an even number of double quotes."""
    return (
        F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))
    ).bitwiseAND(1) == 0


def split_fields(line: Column) -> Column:
    """Split a CSV line into an array of unquoted, untrimmed fields.

    Unlike ``from_csv``, this needs no schema and preserves the actual field count.
    """

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(_matches(field, _QUOTED_PATTERN), unescaped).otherwise(field)

    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_QUOTED_PATTERN}|[^,]*+),"), 1
    )
    return F.when(line.contains('"'), F.transform(raw_fields, unquote)).otherwise(
        F.split(line, ",")
    )
