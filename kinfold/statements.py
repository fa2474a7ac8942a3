"""Reference SQL definitions of each job's output, in the DuckDB dialect.

The definitions live in the ``sql`` directories next to the jobs and favor clarity over
scalability. The tests compare each job's output against its definition.

A ``-- uses:`` line lists the other definitions that a file reads as tables. The syntax
``alias = name(input: other)`` reads ``name`` with one of its inputs overridden by another
definition or a date.
"""

import re
from functools import cache
from pathlib import Path

_USES_LINE = re.compile(r"^-- uses: (.*)$", re.MULTILINE)
_REBINDING_PATTERN = re.compile(r"(\w+) = (\w+)\((\w+): ([\w-]+)\)")


@cache
def _load_sql_files() -> dict[str, str]:
    paths = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}


def _collect_ctes(name: str, overrides: dict[str, str]) -> dict[str, str]:
    """Return the CTEs for ``name`` and its transitive dependencies, in dependency order."""
    if name in overrides:
        return {name: overrides[name]}
    ctes = {}
    for line in _USES_LINE.findall(_load_sql_files()[name]):
        for dependency in line.split(", "):
            if rebinding := _REBINDING_PATTERN.fullmatch(dependency):
                alias, target, input_name, value = rebinding.groups()
                is_date = value[0].isdigit()
                query = (
                    f"SELECT DATE '{value}' AS day\n"
                    if is_date
                    else _build_query(value, overrides)
                )
                ctes[alias] = _build_query(target, {**overrides, input_name: query})
            else:
                ctes |= _collect_ctes(dependency, overrides)
    return {**ctes, name: _load_sql_files()[name]}


def _build_query(name: str, overrides: dict[str, str]) -> str:
    ctes = (
        f"{alias} AS (\n{query})"
        for alias, query in _collect_ctes(name, overrides).items()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}\n"


def names() -> list[str]:
    """Return the names of all SQL definitions."""
    return list(_load_sql_files())


def load(name: str) -> str:
    """Return a definition as a self-contained SQL statement over the input tables."""
    return _build_query(name, {})
