"""DuckDB reference SQL for validating the query results against a second engine.

Each `.sql` file contains one SELECT over views named after the source tables. A `-- uses: a, b` line declares
dependencies on the results of other files.
"""

from __future__ import annotations

import re
from pathlib import Path

from matflow.sources.plant import MOVEMENTS

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def equivalent_sql(name: str, movements: str | None = None) -> str:
    """Return the query in `<name>.sql` as a self-contained statement, with its dependencies inlined as CTEs.

    If given, `movements` names a query whose result replaces the movements table.
    """
    ctes = {MOVEMENTS: equivalent_sql(movements)} if movements else {}

    def add_cte(cte_name: str) -> None:
        sql = _SQL_FILES[cte_name].read_text(encoding="utf-8")
        for dependency_list in _USES_PATTERN.findall(sql):
            for dependency in dependency_list.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
