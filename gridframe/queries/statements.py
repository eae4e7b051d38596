"""Reference SQL (DuckDB dialect) that the tests use to verify query results.

Each file in ``sql/`` is a single ``SELECT`` over the input tables and other SQL files, which it references as tables.
A file that starts with ``-- Over the raw cases`` reads the tables parsed from the case files instead of the loaded ones.
"""

import re
from functools import cache
from importlib import resources

_RAW_CASES_MARKER = "-- Over the raw cases"


@cache
def _load_sql_files() -> dict[str, str]:
    files = (resources.files(__package__) / "sql").iterdir()
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in files
    }


def has_statement(name: str) -> bool:
    """Return whether a reference SQL statement exists for ``name``."""
    return name in _load_sql_files()


def get_statement(name: str) -> str:
    """Return a self-contained SQL statement over the input tables for the query ``name``."""
    return build_statement(
        f"SELECT * FROM {name}",
        over_raw_cases=_load_sql_files()[name].startswith(_RAW_CASES_MARKER),
    )


def build_statement(query: str, over_raw_cases: bool = False) -> str:
    """Prefix ``query`` with its transitive dependencies as common table expressions."""
    ctes: dict[str, str] = {}

    def resolve_references(sql: str, use_raw: bool) -> str:
        def resolve_table(match: re.Match) -> str:
            keyword, table = match.groups()
            table = (
                f"raw_{table}" if use_raw and has_statement(f"raw_{table}") else table
            )
            if has_statement(table) and table not in ctes:
                ctes[table] = resolve_references(
                    _load_sql_files()[table], use_raw and not table.startswith("raw_")
                )
            return keyword + table

        return re.sub(r"\b((?:FROM|JOIN)\s+)(\w+)", resolve_table, sql)

    query = resolve_references(query, over_raw_cases)
    return (
        "WITH "
        + ",\n".join(f"{name} AS MATERIALIZED (\n{sql})" for name, sql in ctes.items())
        + f"\n{query}"
    )
