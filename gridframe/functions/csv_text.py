"""JVM-side expressions for parsing and writing the CSV dialect of case and result files.

Spark's CSV source applies one schema to all files by position and discards line numbers. Here every file has its own
header and the line number identifies the hour, so files are read as text and parsed with string functions.

* A leading byte-order mark is dropped. Lines end in LF or CRLF; empty lines are skipped.
* A double-quoted cell may contain commas and doubled quotes. An unclosed quote ends at the end of the line, and text
  after a closing quote remains part of the cell. Text is not trimmed.
* Empty cells and cells that cannot be parsed as the requested type are null.
"""

from gridframe.functions.expressions import sql_literal
from gridframe.functions.numeric import finite_or_null

_QUOTED_CONTENT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
_NEXT_CELL_PATTERN = sql_literal(rf',((?:"{_QUOTED_CONTENT_PATTERN}"?+)?+[^,]*+)')
_QUOTED_CELL_PATTERN = sql_literal(rf'(?s)^"({_QUOTED_CONTENT_PATTERN})"?+(.*)')
_PLAIN_NUMBER_PATTERN = sql_literal(r"^-?+[0-9]{1,18}+(?:\.[0-9]*+)?+\z")
_NUMBER_PATTERN = sql_literal(
    r"^ *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)
_TIMESTAMP_PATTERN = sql_literal(
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?\z"
)
_NEEDS_QUOTES_PATTERN = sql_literal(r'[",\r\n\x{FEFF}]')


def split_lines(text: str) -> str:
    """Split a file into an array of non-empty lines, header first."""
    body = rf"if(startswith({text}, '\uFEFF'), substr({text}, 2), {text})"
    return rf"array_remove(split(replace({body}, '\r\n', '\n'), '\n'), '')"


def split_cells(line: str) -> str:
    """Split a line into an array of unquoted cells; empty cells are ``''``. Lines without quotes use a plain split."""
    unescaped = (
        f"""replace(regexp_extract(raw, {_QUOTED_CELL_PATTERN}, 1), '""', '"')"""
    )
    unquoted = f"""if(startswith(raw, '"'), concat({unescaped}, regexp_extract(raw, {_QUOTED_CELL_PATTERN}, 2)), raw)"""
    quote_aware_split = f"transform(regexp_extract_all(concat(',', {line}), {_NEXT_CELL_PATTERN}, 1), raw -> {unquoted})"
    return f"""if(contains({line}, '"'), {quote_aware_split}, split({line}, ','))"""


def get_cell_by_header(name: str, header: str = "header", cells: str = "cells") -> str:
    """Return the cell in the first column named exactly ``name``, or null if the column or the cell is missing."""
    return f"get({cells}, int(array_position({header}, {sql_literal(name)})) - 1)"


def as_text(cell: str) -> str:
    """Return the cell's text, or null if it is empty."""
    return f"if({cell} = '', NULL, {cell})"


def as_number(cell: str) -> str:
    """Parse the cell as a finite decimal number. A plain cast would also accept ``NaN``, ``1d`` and ``0x1p3``.

    Nearly all cells are short plain decimals, which cannot overflow and take a fast path with a single cast.
    """
    slow_path = f"if({cell} RLIKE {_NUMBER_PATTERN}, {finite_or_null(f'try_cast({cell} AS DOUBLE)')}, NULL)"
    return f"if({cell} RLIKE {_PLAIN_NUMBER_PATTERN}, double({cell}), {slow_path})"


def as_int(cell: str) -> str:
    """Parse the cell as a 32-bit integer, accepting forms such as ``2.0``."""
    number = f"try_cast({cell} AS DOUBLE)"
    return f"if({cell} RLIKE {_NUMBER_PATTERN} AND {number} = rint({number}), try_cast({number} AS INT), NULL)"


def as_timestamp(cell: str) -> str:
    """Parse the cell as a timestamp without a time zone."""
    return f"if({cell} RLIKE {_TIMESTAMP_PATTERN}, try_cast({cell} AS TIMESTAMP_NTZ), NULL)"


def quote_cell(text: str) -> str:
    """Quote and escape ``text`` where needed so that it round-trips through ``split_cells``."""
    return f"""if({text} RLIKE {_NEEDS_QUOTES_PATTERN}, concat('"', replace({text}, '"', '""'), '"'), {text})"""


CELL_PARSERS = {"string": as_text, "double": as_number, "int": as_int}
