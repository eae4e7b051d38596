"""The parts of a URL and its canonical form, as JVM-side expressions."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    rtrim,
    sort_array,
    split,
    substring_index,
    translate,
    when,
)

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"

# Query parameters that only tell where a visitor came from.
_TRACKING_PARAMETER_PATTERN = r"(?i)^(utm_[^=]*|fbclid|gclid|msclkid|ref)(=|\z)"


def lower_ascii(text: Column) -> Column:
    """``text`` with A to Z in lower case, and all other letters as they are."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def extract_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, in lower case; empty for null or without ``://``."""
    return lower_ascii(_extract_url_part(url, 1))


def extract_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``, unchanged; empty for null or without ``://``."""
    return _extract_url_part(url, 2)


def canonicalize_url(url: Column) -> Column:
    """One spelling for the URLs that name the same page, like ``//example.org/a?b=1``; null without a host.

    The scheme, user name, port 80 or 443, a leading ``www.``, a final dot or slash, the fragment and tracking
    parameters fall away, and the other parameters are sorted.
    """
    host = regexp_replace(
        substring_index(extract_host(url), "@", -1), r"^www\.|\.?(:(80|443)?)?\z", ""
    )
    path = rtrim(extract_path(url), lit("/"))
    parameters = F.filter(
        split(_extract_url_part(url, 3), "&"),
        lambda pair: (pair != "") & ~pair.rlike(_TRACKING_PARAMETER_PATTERN),
    )
    query = regexp_replace(array_join(sort_array(parameters), "&"), r"^(?!\z)", "?")
    return when(_extract_url_part(url, 1) != "", concat(lit("//"), host, path, query))


def _extract_url_part(url: Column, number: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, number)
