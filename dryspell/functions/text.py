"""Text helpers for station files and reports."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr

# All whitespace characters in ISO-8859-1.
WHITESPACE = " \t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x85\xa0"

_QUOTED_PATTERN = r'"((?:[^"]++|"")*+)"?+'
_CELL_PATTERN = rf";((?:{_QUOTED_PATTERN})?+[^;]*+)"


def strip_sql(col: str) -> str:
    """Strip leading and trailing `WHITESPACE` characters from `col`."""
    escaped = "".join(f"\\u{ord(character):04x}" for character in WHITESPACE)
    return f"btrim({col}, '{escaped}')"


def split_cells_sql(line: str) -> str:
    """Split a semicolon-delimited line into cells.

    A cell that starts with a double quote may contain `;` and uses `""` as an escaped quote. Unlike `from_csv`,
    this distinguishes missing cells from empty ones.
    """
    unescaped = (
        f"""replace(regexp_extract(cell, r'^{_QUOTED_PATTERN}', 1), '""', '"')"""
    )
    unquoted = f"concat({unescaped}, regexp_replace(cell, r'^{_QUOTED_PATTERN}', ''))"
    parsed_cells = f"transform(regexp_extract_all(concat(';', {line}), r'{_CELL_PATTERN}', 1), cell -> {unquoted})"
    return f"""IF(contains({line}, '"'), {parsed_cells}, split({line}, ';'))"""


def concat_matching_names(conditions: Mapping[str, str]) -> Column:
    """Return the comma-separated names whose SQL condition is true, or an empty string if none match."""
    names = ", ".join(
        f"IF({condition}, '{name}', NULL)" for name, condition in conditions.items()
    )
    return expr(f"concat_ws(',', {names})")
