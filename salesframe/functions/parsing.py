"""Column expressions for lenient parsing of exported text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spellings of a missing value in exported files: the empty field and the
# standard "not available" tokens of spreadsheet and dataframe tools.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Plain decimal text: optional sign, digits, optional fraction.  Anything else
# (words, decimal commas, exponents, surrounding blanks) is not a number.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
DECIMAL_TEXT_DUCKDB = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"


def null_if_missing(col: Column) -> Column:
    """The text itself, or NULL when it is one of the missing-value tokens."""
    return F.when(~col.isin(*MISSING_TOKENS), col)


def parse_number(col: Column) -> Column:
    """Double from plain decimal text; NULL for anything else.

    The regex guard runs before the cast so that ANSI mode never raises and
    text such as ``1d`` or ``1221,77`` is rejected rather than reinterpreted.
    """
    return F.when(col.rlike(DECIMAL_TEXT), col.try_cast("double"))


def duckdb_parse_number(name: str) -> str:
    """The same rule as :func:`parse_number`, as DuckDB SQL text."""
    return (
        f"CASE WHEN regexp_full_match({name}, '{DECIMAL_TEXT_DUCKDB}') "
        f"THEN TRY_CAST({name} AS DOUBLE) END"
    )


def duckdb_missing_list() -> str:
    """The missing-value tokens as a DuckDB SQL list."""
    return ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
