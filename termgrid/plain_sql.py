"""Reference SQL statements, in DuckDB's dialect, that define the expected results of the exact queries.

Each ``.sql`` file in the package is a single SELECT, written for clarity rather than performance;
the tests compare the Spark jobs against them. A ``-- uses: a, b`` line makes the files
``a.sql`` and ``b.sql`` available as CTEs with those names.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8").strip()
        for path in Path(__file__).parent.rglob("*.sql")
    }


def has_statement(name: str) -> bool:
    return name in _load_sql_files()


def build_statement(name: str) -> str:
    """Build the named statement over the standard tables, including all its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{dep} AS MATERIALIZED (\n{_load_sql_files()[dep]}\n)"
        for dep in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = re.findall(
        r"\w+",
        " ".join(re.findall(r"^-- uses:(.*)$", _load_sql_files()[name], re.MULTILINE)),
    )
    return list(
        dict.fromkeys(
            [
                *(
                    resolved
                    for dep in direct_deps
                    for resolved in _resolve_dependencies(dep)
                ),
                name,
            ]
        )
    )
