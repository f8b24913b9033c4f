"""Reference SQL (DuckDB dialect) that defines each job's output under the default settings.

The queries are in the `sql` directories next to the jobs, one file per result, and are written for
clarity rather than speed. The tests compare each job against its reference query.
"""

from __future__ import annotations

import re
from functools import lru_cache
from pathlib import Path

from pageworth.sources.logs import ALL_LOGS


def defined_names() -> set[str]:
    return set(_read_sql_files())


def sql_definition(name: str) -> str:
    """Build a self-contained query over the raw tables, with dependencies inlined as CTEs.

    A SQL file can select from another file by name, or inline an expression with `{{name}}`.
    `{{site:name}}` evaluates the named query against another site's logs.
    """
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = re.sub(
            r"\{\{(\w+)}}",
            lambda match: f"({_read_sql_files()[match[1]]})",
            _read_sql_files()[cte_name],
        )
        for source in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if source in _read_sql_files() and source not in ctes:
                add_cte(source)
        ctes[cte_name] = re.sub(
            r"\{\{(\w+):(\w+)}}",
            lambda match: _site_sql_definition(*match.groups()),
            sql,
        )

    add_cte(name)
    clauses = ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
    return f"WITH {clauses}\nSELECT * FROM {name}"


def _site_sql_definition(site: str, name: str) -> str:
    log_table_pattern = rf"\b((?:FROM|JOIN)\s+)({'|'.join(ALL_LOGS)})\b"
    return "(" + re.sub(log_table_pattern, rf"\1{site}_\2", sql_definition(name)) + ")"


@lru_cache(maxsize=None)
def _read_sql_files() -> dict[str, str]:
    paths = Path(__file__).parent.glob("*/sql/*.sql")
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}
