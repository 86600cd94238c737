"""Reference implementations of the queries in DuckDB SQL, used to cross-check the Spark code.

Each file in `sql/` is one SELECT over the input tables. A `-- uses: a, b` line declares the other files that
it references as tables. These definitions favour clarity over speed.
"""

import re
from importlib.resources import files


def _read_sql(name: str) -> str:
    return files(__package__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> list[str]:
    match = re.search(r"^-- uses: (.+)$", _read_sql(name), re.MULTILINE)
    deps = [
        dep
        for direct_dep in (match[1].split(", ") if match else ())
        for dep in _resolve_dependencies(direct_dep)
    ]
    return list(dict.fromkeys([*deps, name]))


def sql_definition(name: str) -> str:
    """Return the named definition as a single SQL statement, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{dep} AS MATERIALIZED (\n{_read_sql(dep)})"
        for dep in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
