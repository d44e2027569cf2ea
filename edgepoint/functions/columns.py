"""Column expressions shared by the parsers and operators.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns end in \z, the very end of the text: Java's $ would also match before a
# final line break, accepting values such as "12\r".
# White space that separates records on a line: space, tab, CR and LF only.
LINE_SPACE = "[ \t\r\n]"
# A signed decimal integer as written in edge files: ASCII digits, optional leading minus.
SIGNED_INT = r"^-?[0-9]+\z"
# A plain unsigned decimal integer.
UNSIGNED_INT = r"^[0-9]+\z"
# A decimal number with optional sign, fraction and exponent (the strict point parser).
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# A plain decimal without exponent (the lenient point parser).
PLAIN_DECIMAL = r"^[-+]?([0-9]*\.[0-9]+|[0-9]+)\z"


def trim_space(col: Column, chars: str = LINE_SPACE) -> Column:
    """Remove leading and trailing runs of the given white-space class."""
    return F.regexp_replace(col, f"^{chars}+|{chars}+\\z", "")


def space_tokens(col: Column) -> Column:
    """Non-empty tokens of a line split at runs of space, tab, CR and LF."""
    return F.split(F.btrim(col, F.lit(" \t\r\n")), f"{LINE_SPACE}+")


def strip_trailing_commas(col: Column) -> Column:
    return F.regexp_replace(col, r",+\z", "")


def comma_fields(col: Column) -> Column:
    """Fields of a token split at every comma, keeping empty fields."""
    return F.split(col, ",", -1)


def int64_or_null(text: Column, pattern: str = SIGNED_INT) -> Column:
    """The text as a 64-bit integer when it matches ``pattern`` and fits, else null."""
    return F.when(text.rlike(pattern), text.try_cast("bigint"))


def finite_double_or_null(text: Column, pattern: str = DECIMAL_NUMBER) -> Column:
    """The text as a double when it is a decimal number of the given form, else null."""
    value = text.try_cast("double")
    return F.when(text.rlike(pattern) & ~F.isnan(value) & (F.abs(value) < F.lit(float("inf"))), value)


def seed_digest(seed, *parts: Column) -> Column:
    """md5 hex digest of ``seed:part1:part2...``: a partition-independent random order."""
    return F.md5(F.concat_ws(":", F.lit(str(seed)), *[p.cast("string") for p in parts]))
