"""Reference query definitions in DuckDB SQL, which the tests compare the Spark code against.

Each ``sql/<name>.sql`` file in a package contains one ``SELECT``. Two comment directives make
other definitions available to it as CTEs::

    -- uses: median_blend, listings
    -- with: old_fact = fct_daily_rates over old_landing

``with`` evaluates a definition with another one substituted for ``rate_observations``.
"""

import re
from pathlib import Path

_USES_DIRECTIVE = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_WITH_DIRECTIVE = re.compile(r"^-- with: (\w+) = (\w+) over (\w+)$", re.MULTILINE)


class SqlDefinitions:
    """Registry of the SQL definitions in this library and in packages under ``extra_roots``."""

    def __init__(self, *extra_roots: Path):
        roots = (Path(__file__).parent, *extra_roots)
        self._files = {
            file.stem: file for root in roots for file in root.glob("*/sql/*.sql")
        }

    def __contains__(self, name: str) -> bool:
        return name in self._files

    def statement(self, name: str) -> str:
        """Return a definition as a self-contained SQL statement over the input tables."""
        return _build_cte_query(name, self._tables_for(name))

    def _tables_for(self, name: str) -> dict[str, str]:
        sql = self._files[name].read_text(encoding="utf-8")
        ctes: dict[str, str] = {}
        for dependency_list in _USES_DIRECTIVE.findall(sql):
            for dependency in dependency_list.split(", "):
                ctes |= self._tables_for(dependency)
        for alias, dependency, source in _WITH_DIRECTIVE.findall(sql):
            ctes |= self._tables_for(source)
            source_override = {"rate_observations": f"SELECT * FROM {source}\n"}
            ctes[alias] = _build_cte_query(
                dependency, source_override | self._tables_for(dependency)
            )
        return ctes | {name: sql}


def _build_cte_query(name: str, ctes: dict[str, str]) -> str:
    cte_clauses = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_clauses}\nSELECT * FROM {name}\n"
