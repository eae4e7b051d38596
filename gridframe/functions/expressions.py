"""Helpers that build literals, lookups and window clauses as Spark SQL strings."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

FRAME_THROUGH_CURRENT_ROW = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
FRAME_BEFORE_CURRENT_ROW = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
FRAME_WHOLE_PARTITION = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expression strings to columns, for ``agg`` and other methods that do not accept SQL strings."""
    return [expr(expression) for expression in expressions]


def sql_literal(text: str) -> str:
    """Quote ``text`` as a string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def sql_literal_list(texts: Iterable[str]) -> str:
    """Quote ``texts`` as a comma-separated list of string literals."""
    return ", ".join(sql_literal(text) for text in texts)


def is_in(value: str, texts: Iterable[str]) -> str:
    """Build an ``IN`` predicate that tests ``value`` against a list of strings, which may be empty."""
    literals = sql_literal_list(texts)
    return f"{value} IN ({literals})" if literals else "false"


def map_values(value: str, mapping: Mapping[str, str]) -> str:
    """Look up ``value`` in a small static mapping; unmapped values become null."""
    branches = " ".join(
        f"WHEN {sql_literal(source)} THEN {sql_literal(target)}"
        for source, target in mapping.items()
    )
    return f"CASE {value} {branches} END"


def over(keys: Sequence[str], order_by: str = "", frame: str = "") -> str:
    """Build a window clause. Partition ``keys`` are required, so no window spans a whole table."""
    order_clause = f" ORDER BY {order_by} {frame}" if order_by else ""
    return f"OVER (PARTITION BY {', '.join(keys)}{order_clause})"
