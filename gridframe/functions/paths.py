"""Expressions for parsing folder names and file paths."""


def parse_folder_year(folder: str) -> str:
    """Extract the first four consecutive digits as the year, so ``results1998`` and ``results_1998`` both give 1998."""
    return f"try_cast(regexp_extract({folder}, '[0-9]{{4}}', 0) AS INT)"


def folder_id(name: str) -> str:
    """Return a stable id for a case or run folder: n for ``case_<n>`` or ``run_<n>``, otherwise a hash of the name."""
    parsed_id = (
        f"try_cast(regexp_extract({name}, '^(?:case|run)_(-?[0-9]+)$', 1) AS BIGINT)"
    )
    return f"coalesce({parsed_id}, shiftrightunsigned(xxhash64({name}), 1))"


def decode_uri_path(uri_part: str) -> str:
    """Percent-decode part of a file URI, preserving plus signs instead of decoding them as spaces."""
    return f"url_decode(replace({uri_part}, '+', '%2B'))"
