"""DuckDB reference queries that define the expected job outputs for testing the Spark code.

Each ``.sql`` file next to a job's code contains one query over the input tables. The directive
``-- uses: a, b as c`` includes queries from other files as CTEs named ``a`` and ``c``.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def list_definition_names() -> set[str]:
    """Return the names of all SQL definitions, for both jobs and shared relations."""
    return set(_paths())


def load_sql_definition(name: str) -> str:
    """Load ``<name>.sql`` as a self-contained statement, with dependencies inlined as CTEs."""
    query = _paths()[name].read_text(encoding="utf-8")
    deps = [
        entry.split()
        for line in _USES_PATTERN.findall(query)
        for entry in line.split(",")
    ]
    if not deps:
        return query
    ctes = ",\n".join(
        f"{tokens[-1]} AS (\n{load_sql_definition(tokens[0])})" for tokens in deps
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query})\n"


@cache
def _paths() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}
