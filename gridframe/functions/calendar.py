"""Weather-year arithmetic.

Hourly files have no usable timestamp column, so the row position identifies the hour. These expressions map between
years and row offsets in closed form. They read a case's run settings from the columns in ``CALENDAR_SETTING_COLUMNS``.
"""

CALENDAR_SETTING_COLUMNS = ["first_year", "last_year", "hours_per_year", "carry_rows"]

# Lengths of full weather years. The weather data ends one day early in 2020, so that leap year is short.
COMMON_YEAR_HOURS = 8760
LEAP_YEAR_HOURS = 8784
SHORT_LEAP_YEAR = 2020

HOURS_PER_DAY = 24
HOURS_PER_WEEK = 168

# Week-based salts wrap around at this value, which bounds row replication even for an extremely long year.
NUM_WEEK_SALTS = 2048

_FIXED_HOURS = "if(hours_per_year > 0, bigint(hours_per_year), NULL)"


def hours_in_year(year: str) -> str:
    """Return the number of time series rows in ``year``."""
    full_year_hours = f"if({year} % 4 = 0 AND {year} <> {SHORT_LEAP_YEAR}, {LEAP_YEAR_HOURS}L, {COMMON_YEAR_HOURS}L)"
    return f"coalesce({_FIXED_HOURS}, {full_year_hours})"


def rows_before_year(year: str) -> str:
    """Return the row offset of ``year``: the number of time series rows in the case's earlier years."""
    leap_days = f"({_leap_years_before(year)} - {_leap_years_before('first_year')})"
    full_year_offset = (
        f"({year} - first_year) * {COMMON_YEAR_HOURS}L + {leap_days} * {HOURS_PER_DAY}"
    )
    return f"if(carry_rows, coalesce(({year} - first_year) * {_FIXED_HOURS}, {full_year_offset}), 0L)"


def year_of_row(row: str) -> str:
    """Return the year that contains time series row ``row``, assuming consecutive years with no upper bound.

    Full years start within two days of a multiple of their mean length, so the estimate is at most one year too high.
    """
    mean_hours = (3 * COMMON_YEAR_HOURS + LEAP_YEAR_HOURS) // 4
    estimated_year = f"(first_year + ({row} + {2 * HOURS_PER_DAY}) div {mean_hours})"
    corrected_year = (
        f"{estimated_year} - int({rows_before_year(estimated_year)} >= {row})"
    )
    return f"try_cast(coalesce(first_year + ({row} - 1) div {_FIXED_HOURS}, {corrected_year}) AS INT)"


def year_range(first: str, last: str) -> str:
    """Return the array of years from ``first`` to ``last``; null, not a descending array, if ``last`` is smaller."""
    return f"if({first} <= {last}, sequence(int({first}), int({last})), NULL)"


def hour_to_timestamp(year: str, hours: str = "0") -> str:
    """Return the timestamp ``hours`` after 1 January 00:00 of ``year``, ignoring time zones and daylight saving."""
    return (
        f"timestampadd(HOUR, {hours}, CAST(make_date({year}, 1, 1) AS TIMESTAMP_NTZ))"
    )


def week_index(ts: str) -> str:
    """Return a sequential week number, used as a salt to spread the hours of a large case or zone across tasks."""
    return f"pmod(unix_date(date({ts})) div 7, {NUM_WEEK_SALTS})"


def weeks_between(first_ts: str, last_ts: str) -> str:
    """Return the array of ``week_index`` values from ``first_ts`` to ``last_ts``."""
    return salts_between(
        f"unix_date(date({first_ts})) div 7", f"unix_date(date({last_ts})) div 7"
    )


def salts_between(first: str, last: str) -> str:
    """Return the distinct remainders modulo ``NUM_WEEK_SALTS`` of the integers from ``first`` to ``last``."""
    return f"transform(sequence({first}, least({last}, {first} + {NUM_WEEK_SALTS - 1})), n -> pmod(n, {NUM_WEEK_SALTS}))"


def whole_hours_between(start: str, end: str) -> str:
    """Return the hours from ``start`` to ``end``, rounded down. ``timestampdiff`` would use the session time zone."""
    return f"bigint(floor(CAST({end} - {start} AS DECIMAL(20, 6)) / 3600))"


def _leap_years_before(year: str) -> str:
    return f"(({year} + 3) div 4 - int({year} > {SHORT_LEAP_YEAR}))"
