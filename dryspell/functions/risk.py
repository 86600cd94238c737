"""The five fire-risk classes."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Classes in ascending order of severity, and the inclusive upper index bound of each class except the last.
RISK_CLASSES = ("Nenhum", "Fraco", "Médio", "Grande", "Perigosíssimo")
CLASS_UPPER_BOUNDS = (300, 500, 1000, 4000)

HIGH_RISKS = RISK_CLASSES[-2:]
EXTREME_RISK = RISK_CLASSES[-1]

# Models encode the classes in alphabetical order, so codes do not reflect severity.
CLASSES_BY_CODE = tuple(sorted(RISK_CLASSES))


def _to_sql_list(names: Sequence[str]) -> str:
    return ", ".join(f"'{name}'" for name in names)


def _class_index(risk_col: str, class_names: Sequence[str]) -> Column:
    branches = " ".join(
        f"WHEN '{name}' THEN {position}" for position, name in enumerate(class_names)
    )
    return expr(f"CASE {risk_col} {branches} END")


def classify(index_col: str) -> Column:
    """Map an index value to its risk class. Upper bounds are inclusive, and null maps to the lowest class."""
    branches = " ".join(
        f"WHEN coalesce({index_col}, 0) <= {upper_bound} THEN '{name}'"
        for name, upper_bound in zip(RISK_CLASSES, CLASS_UPPER_BOUNDS)
    )
    return expr(f"CASE {branches} ELSE '{EXTREME_RISK}' END")


def is_high(risk_col: str = "risk") -> Column:
    """Return whether the class is one of the two that trigger an alert. Never null."""
    return expr(
        f"{risk_col} IS NOT NULL AND {risk_col} IN ({_to_sql_list(HIGH_RISKS)})"
    )


def severity(risk_col: str = "risk") -> Column:
    """Return the severity level from 0 (lowest) to 4 (highest), or null for an unknown class."""
    return _class_index(risk_col, RISK_CLASSES)


def from_severity(severity_col: str) -> Column:
    return expr(f"get(array({_to_sql_list(RISK_CLASSES)}), {severity_col})")


def code(risk_col: str) -> Column:
    """Return the model's code for a risk class, or null for an unknown class."""
    return _class_index(risk_col, CLASSES_BY_CODE)


def from_code(code_col: str) -> Column:
    return expr(f"get(array({_to_sql_list(CLASSES_BY_CODE)}), {code_col})")
