"""Column expressions that read the raw text of a task export.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation and works the same in batch and streaming.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-value spellings that a CSV export uses for a missing value; matched
# exactly, with case. '-' is deliberately not among them.
MISSING_TOKENS = [
    "",
    "NA",
    "N/A",
    "n/a",
    "null",
    "NULL",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
]

# A decimal number: optional sign, digits with optional fraction (or a bare
# fraction), optional exponent. Outer white space is removed first.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Accepted time layout: YYYY-MM-DD HH:MM:SS, space or T, up to six fraction digits.
TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"

# Outer white space, tabs included.
OUTER_SPACE_PATTERN = r"^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$"

# Delay-flag spellings, compared after stripping and lower-casing.
DELAYED_SPELLINGS = ["1", "yes", "true", "y", "delayed"]
ON_TIME_SPELLINGS = ["0", "no", "false", "n", "on time", "ontime"]


def null_if_missing(c: Column) -> Column:
    """NULL when the whole value is a missing-value spelling, else the value unchanged."""
    return F.when(~c.isin(MISSING_TOKENS), c)


def strip_outer(c: Column) -> Column:
    """Remove leading and trailing white space, tabs included."""
    return F.regexp_replace(c, OUTER_SPACE_PATTERN, "")


def is_number(c: Column) -> Column:
    """True when the text, stripped, is a decimal number; NULL for NULL input."""
    return strip_outer(c).rlike(NUMBER_PATTERN)


def parse_number(c: Column) -> Column:
    """The value as a double when it is a decimal number, else NULL.

    The pattern gate matters: a bare cast would also accept '12d' or '7f'.
    """
    s = strip_outer(c)
    return F.when(s.rlike(NUMBER_PATTERN), s.try_cast("double"))


def delay_flag_value(c: Column) -> Column:
    """Map a raw delay-flag spelling to 1.0, 0.0 or NULL."""
    s = F.lower(strip_outer(c))
    return (
        F.when(s.isin(DELAYED_SPELLINGS), F.lit(1.0))
        .when(s.isin(ON_TIME_SPELLINGS), F.lit(0.0))
        .when(s.rlike(NUMBER_PATTERN), F.when(s.try_cast("double") > 0, F.lit(1.0)).otherwise(F.lit(0.0)))
    )


def parse_time(c: Column) -> Column:
    """Wall-clock timestamp for text in the accepted layout naming a real time, else NULL."""
    return F.when(c.rlike(TIME_PATTERN), F.regexp_replace(c, "T", " ").try_cast("timestamp_ntz"))


def standard_header(name: str, standard_names: list[str]) -> str:
    """Map one header to its standard name.

    The header is stripped, lower-cased and its spaces turned into
    underscores; if that equals the lower-case form of a standard name, the
    standard name is used, otherwise the stripped header.
    """
    stripped = name.strip()
    key = stripped.lower().replace(" ", "_")
    for standard in standard_names:
        if standard.lower() == key:
            return standard
    return stripped
