"""Convert row-indexed cells into timestamped hourly demand, availability and reserve requirements.

The data can be heavily skewed towards one case, so cells are never joined on ``case_id`` alone. They are sort-merge
joined to their owner (the zone or unit their column belongs to), and timestamps are derived from the owner's study
period. No hash or broadcast joins are used, and bucketed cells are not shuffled at all.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame

from gridframe.functions.calendar import (
    HOURS_PER_WEEK,
    NUM_WEEK_SALTS,
    hour_to_timestamp,
    rows_before_year,
    salts_between,
    weeks_between,
    year_of_row,
    hours_in_year,
    year_range,
)
from gridframe.functions.expressions import (
    FRAME_WHOLE_PARTITION,
    exprs,
    sql_literal,
    is_in,
    over,
)
from gridframe.keys import (
    CASE_KEY,
    CASE_YEAR_KEY,
    HOUR_KEY,
    SERIES_KEY,
    ZONE_KEY,
    ZONE_HOUR_KEY,
)
from gridframe.operators.bundles import bundle_rows, unbundled
from gridframe.operators.lookups import attach_regulation_fraction
from gridframe.operators.runs import (
    HOUR_MICROS,
    RUN_SCHEMA,
    Run,
    repartition_bundles,
    split_by_week,
    flat_map_rows,
    concat_runs,
)
from gridframe.sources.layout import DEMAND_PREFIX, LOAD_PREFIX
from gridframe.workspace import is_bucketed, portioned

DEMAND_SERIES = f"concat({sql_literal(DEMAND_PREFIX)}, zone_no)"

# Columns needed to map a series row to a timestamp: three case settings and the array of study years.
PERIOD_COLUMNS = ["first_year", "hours_per_year", "carry_rows", "years"]

# Columns that vary between the cells of one series.
CELL_COLUMNS = ["row_idx", "cell_value"]

# The sheets in which each kind of owner has a column.
SHEETS_BY_KIND = {
    "load": ("demand",),
    "vre": ("variability",),
    "must_run": ("variability",),
    "hydro": ("variability", "budget"),
}

# Horizon and interval in hours; None means the length of the weather year.
FORECAST_LAYOUTS = {"whole": (None, None), "rolling": (24, 12)}


def study_periods(cases: DataFrame) -> DataFrame:
    """Add ``years``, the array of each case's weather years."""
    return cases.selectExpr("*", f"{year_range('first_year', 'last_year')} AS years")


def filter_periods(periods: DataFrame, selection: DataFrame) -> DataFrame:
    """Restrict periods to the cases and weather years in ``selection``. Each year's series row range is unchanged."""
    selected_years = selection.groupBy(*CASE_KEY).agg(
        *exprs("collect_set(weather_year) AS wanted")
    )
    return periods.join(selected_years, CASE_KEY).selectExpr(
        "* EXCEPT (years, wanted)", "array_intersect(years, wanted) AS years"
    )


def attach_period(owners: DataFrame, periods: DataFrame) -> DataFrame:
    """Join each case's ``PERIOD_COLUMNS`` to its zones or units, unless they are already present."""
    return (
        owners
        if "years" in owners.columns
        else owners.join(periods.selectExpr(*CASE_KEY, *PERIOD_COLUMNS), CASE_KEY)
    )


def explode_weather_years(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode each period into one row per weather year, with its series row range, time range and ``extra_cols``."""
    return df.selectExpr("*", "explode(years) AS weather_year").selectExpr(
        *CASE_YEAR_KEY,
        *extra_cols,
        f"{hours_in_year('weather_year')} AS hour_count",
        f"{rows_before_year('weather_year')} + 1 AS start_row",
        "start_row + hour_count - 1 AS end_row",
        f"{hour_to_timestamp('weather_year')} AS first_ts",
        f"{hour_to_timestamp('weather_year', 'hour_count - 1')} AS last_ts",
    )


def weather_year_calendar(cases: DataFrame) -> DataFrame:
    """Return each weather year's series row range and its first and last timestamp."""
    return explode_weather_years(study_periods(cases))


def calendar_weeks(calendar: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per weather year and ``week``, for replicating case-level data across weekly partitions."""
    return calendar.selectExpr(
        *CASE_YEAR_KEY,
        *extra_cols,
        f"explode({weeks_between('first_ts', 'last_ts')}) AS week",
    )


def slice_series(cells: DataFrame, calendar: DataFrame) -> DataFrame:
    """Timestamp every cell, with or without an owner, once for each year whose row range contains it.

    Adds ``weather_year``, ``ts``, ``hour_no`` (hours since the start of the year) and the year's ``hour_count``. The
    range join runs as an equi-join on week-sized blocks of rows, so a cell is only compared with the years that overlap
    its block, and a large case is spread over many tasks.
    """
    blocks_sql = salts_between(
        f"start_row div {HOURS_PER_WEEK}", f"end_row div {HOURS_PER_WEEK}"
    )
    year_blocks = calendar.selectExpr("*", f"explode({blocks_sql}) AS block")
    bundled_cols = [
        "row_idx",
        *(
            name
            for name in cells.columns
            if name not in (*SERIES_KEY, "col_idx", "row_idx")
        ),
    ]
    bundles = bundle_rows(
        cells.selectExpr(
            "*", f"pmod(row_idx div {HOURS_PER_WEEK}, {NUM_WEEK_SALTS}) AS block"
        ),
        *bundled_cols,
    )
    return (
        portioned(bundles, "case_id", "block")
        .join(year_blocks.hint("merge"), ["case_id", "block"])
        .transform(unbundled, *bundled_cols)
        .selectExpr(*dict.fromkeys(["case_id", *cells.columns, *year_blocks.columns]))
        .filter("row_idx BETWEEN start_row AND end_row")
        .selectExpr(
            "* EXCEPT (block, start_row, end_row, first_ts, last_ts)",
            "row_idx - start_row AS hour_no",
            "timestampadd(HOUR, hour_no, first_ts) AS ts",
        )
    )


def join_owners(cells: DataFrame, owners: DataFrame, on: str = "series") -> DataFrame:
    """Sort-merge join cells to their owners by case and ``on``, bundling them first unless bucketed by that key."""
    join_keys = ["case_id", on]
    if on == "series" and is_bucketed(cells):
        return cells.join(owners.hint("merge"), join_keys)
    bundled_cols = [name for name in CELL_COLUMNS if name in cells.columns]
    joined = unbundled(
        portioned(bundle_rows(cells, *bundled_cols), *join_keys).join(
            owners.hint("merge"), join_keys
        ),
        *bundled_cols,
    )
    return joined.selectExpr(
        *dict.fromkeys([*join_keys, *cells.columns, *owners.columns])
    )


def join_owner_series(
    cells: DataFrame, owners: DataFrame, on: str = "series"
) -> DataFrame:
    """Join zones or units to their cells by case and ``on``. ``owners`` must include ``PERIOD_COLUMNS``.

    Adds the same columns as ``slice_series``. The unit of parallelism is one column of one file.
    """
    return (
        join_owners(cells, owners, on)
        .selectExpr(
            "*",
            f"explode(if(carry_rows, array({year_of_row('row_idx')}), years)) AS weather_year",
        )
        .selectExpr(
            "*",
            f"{hours_in_year('weather_year')} AS hour_count",
            f"row_idx - 1 - {rows_before_year('weather_year')} AS hour_no",
        )
        .filter(
            "array_contains(years, weather_year) AND hour_no >= 0 AND hour_no < hour_count"
        )
        .selectExpr(
            f"* EXCEPT ({', '.join(PERIOD_COLUMNS)})",
            f"{hour_to_timestamp('weather_year', 'hour_no')} AS ts",
        )
    )


def zonal_loads(cells: DataFrame, zones: DataFrame, periods: DataFrame) -> DataFrame:
    """Return each zone's hourly demand, from the demand column named after its zone number."""
    loads = attach_period(
        zones.selectExpr(*ZONE_KEY, f"{DEMAND_SERIES} AS series"), periods
    )
    return join_owner_series(cells.filter("sheet = 'demand'"), loads).selectExpr(
        *ZONE_HOUR_KEY,
        f"concat({sql_literal(LOAD_PREFIX)}, zone_no) AS load_name",
        "cell_value AS demand_mw",
        "hour_no",
        "hour_count",
    )


def demand_extract(cells: DataFrame, zones: DataFrame, periods: DataFrame) -> DataFrame:
    """Select the trailing columns of the demand file by position, one per zone, as the result folders require."""
    demand = cells.filter("sheet = 'demand'")
    zone_columns = (
        demand.selectExpr("case_id", "col_idx")
        .distinct()
        .selectExpr("*", f"max(col_idx) {over(CASE_KEY)} AS width")
        .join(zones.groupBy("case_id").count(), CASE_KEY)
        .selectExpr("case_id", "col_idx", "int(col_idx - width + count) AS slot")
        .filter("slot >= 1")
    )
    return join_owner_series(
        demand, attach_period(zone_columns, periods), "col_idx"
    ).selectExpr(
        *HOUR_KEY,
        "series",
        "slot",
        "cell_value AS mw",
        f"series = concat({sql_literal(DEMAND_PREFIX)}, slot) AS name_matches",
    )


def hourly_inputs(
    cells: DataFrame,
    owners: DataFrame,
    kinds: Sequence[str],
    hourly_budget: bool = False,
) -> DataFrame:
    """Build hourly inputs for all ``owners`` of the given kinds in a single pass over the cells.

    ``owners`` must include ``PERIOD_COLUMNS``. Loads get ``demand_mw``. Units get ``cf`` and ``available_mw`` from the
    variability column of the same name. Hydro units keep only the hours with both a variability and an energy-budget
    cell, and use one sheet for the whole year (``chosen_sheet``): the one that is lower in the first hour in which they
    differ. ``cf_hourly_min`` is the alternative interpretation, the hourly minimum of both sheets, and is used as
    ``cf`` if ``hourly_budget`` is set.
    """
    selected_cells, selected_owners = _select_cells_and_owners(cells, owners, kinds)
    hourly = join_owner_series(selected_cells, selected_owners).filter(
        "CASE WHEN is_demand THEN kind = 'load' WHEN is_budget THEN kind = 'hydro' ELSE kind <> 'load' END"
    )
    capacity_factor_sql = "cell_value"
    if "hydro" in kinds:
        hourly = _merge_hydro_budget(hourly)
        capacity_factor_sql = f"if(kind = 'hydro', {'cf_hourly_min' if hourly_budget else 'cf_yearly'}, cell_value)"
    return available_power(
        hourly.selectExpr(
            "* EXCEPT (series, is_demand, is_budget, cell_value)",
            "series AS resource",
            "if(is_demand, cell_value, NULL) AS demand_mw",
            f"if(is_demand, NULL, {capacity_factor_sql}) AS cf",
        )
    )


def weekly_inputs(
    cells: DataFrame,
    owners: DataFrame,
    kinds: Sequence[str],
    hourly_budget: bool = False,
) -> DataFrame:
    """Return the demand or available MW of ``hourly_inputs`` as one run per owner and week, without hourly rows."""

    def build_weekly_runs(
        kind: str,
        scale: float,
        years: list[tuple],
        series_bundles: list[Run],
        budget_bundles: list[Run],
    ) -> Iterator[tuple]:
        rows, values = _merge_column_bundles(series_bundles)
        if kind == "hydro":
            budget_rows, budgets = _merge_column_bundles(budget_bundles)
            rows, value_idx, budget_idx = np.intersect1d(
                rows, budget_rows, return_indices=True
            )
            values = values[value_idx]
            budgets = budgets[budget_idx]
        for year, start_row, end_row, first_ts in years:
            year_slice = slice(*rows.searchsorted((start_row, end_row + 1)))
            year_values = (
                _hydro_factors(values[year_slice], budgets[year_slice], hourly_budget)
                if kind == "hydro"
                else values[year_slice]
            )
            for weekly_run in split_by_week(
                first_ts + (rows[year_slice] - start_row) * HOUR_MICROS,
                year_values * scale,
            ):
                yield year, *weekly_run

    selected_cells, selected_owners = _select_cells_and_owners(cells, owners, kinds)
    join_keys = ["case_id", "series"]
    owner_cols = ["zone_no", "unit_no", "kind"]
    sheet_filters = {
        "demand": "is_demand",
        "budget": "is_budget",
        "variability": "NOT (is_demand OR is_budget)",
    }
    collect_bundles_sql = "collect_list(struct(row_idx_run, cell_value_run))"
    bundles_by_series = (
        repartition_bundles(bundle_rows(selected_cells, *CELL_COLUMNS), *join_keys)
        .groupBy(*join_keys)
        .agg(
            *exprs(
                *(
                    f"{collect_bundles_sql} FILTER (WHERE {condition}) AS {sheet}"
                    for sheet, condition in sheet_filters.items()
                )
            )
        )
    )
    calendars = (
        explode_weather_years(selected_owners, "series", *owner_cols, "capacity_mw")
        .groupBy(*join_keys, *owner_cols, "capacity_mw")
        .agg(
            *exprs(
                "collect_list(struct(weather_year, start_row, end_row, first_ts)) AS years"
            )
        )
    )
    scale_sql = "if(kind = 'load', 1D, coalesce(capacity_mw, double('NaN')))"
    input_exprs = [
        "kind",
        scale_sql,
        "years",
        "if(kind = 'load', demand, variability)",
        "budget",
    ]
    joined = bundles_by_series.join(calendars.hint("merge"), join_keys)
    return flat_map_rows(
        joined,
        [*CASE_KEY, *owner_cols],
        input_exprs,
        build_weekly_runs,
        f"weather_year int, week bigint, {RUN_SCHEMA}",
    )


def available_power(capacity_factors: DataFrame) -> DataFrame:
    """Add ``available_mw``, the capacity multiplied by the hourly capacity factor. Values are not clamped."""
    return capacity_factors.selectExpr("*", "cf * capacity_mw AS available_mw")


def regulation_requirement(
    cells: DataFrame, reserve_rows: DataFrame, periods: DataFrame, *extra_cols: str
) -> DataFrame:
    """Compute the hourly regulation reserve as a fraction of the listed zones' demand, keeping hourly ``extra_cols``.

    A zone listed twice is counted twice. The requirement is null for hours in which any listed zone's demand is missing.
    """
    zone_weights = (
        reserve_rows.filter("sheet = 'zones' AND zone_no IS NOT NULL")
        .groupBy(*ZONE_KEY)
        .count()
        .selectExpr(
            "case_id",
            f"{DEMAND_SERIES} AS series",
            "count AS weight",
            f"sum(count) {over(CASE_KEY)} AS listed",
        )
        .transform(attach_regulation_fraction, reserve_rows)
    )
    has_all_zones = "sum(weight) FILTER (WHERE cell_value IS NOT NULL) = max(listed)"
    return (
        join_owner_series(
            cells.filter("sheet = 'demand'"), attach_period(zone_weights, periods)
        )
        .groupBy(*HOUR_KEY, *extra_cols)
        .agg(
            *exprs(
                f"if({has_all_zones}, sum(weight * cell_value), NULL) AS basis_mw",
                "max(reg_fraction) AS fraction",
            )
        )
        .selectExpr(
            *HOUR_KEY, "basis_mw", "basis_mw * fraction AS requirement_mw", *extra_cols
        )
    )


def forecast_windows(
    hourly: DataFrame,
    layouts: Mapping[str, tuple[int | None, int | None]] = FORECAST_LAYOUTS,
    series: Sequence[str] = ("zone_no",),
    values: Sequence[str] = ("demand_mw",),
) -> DataFrame:
    """Assign hourly ``values`` to sliding look-ahead windows of ``horizon`` hours that start every ``interval`` hours.

    ``hourly`` must have ``hour_no`` and ``hour_count``; the columns in ``series`` identify each series. Only windows
    that fit within their weather year are returned. Windows are computed per row, so no shuffle is needed.
    """
    layout_structs = ", ".join(
        f"struct({sql_literal(name)} AS layout, bigint({horizon or 'hour_count'}) AS horizon,"
        f" bigint({interval or 'hour_count'}) AS stride)"
        for name, (horizon, interval) in layouts.items()
    )
    return (
        hourly.selectExpr("*", f"inline(array({layout_structs}))")
        .filter("horizon <= hour_count")
        .selectExpr(
            "*",
            "if(hour_no < horizon, 0, (hour_no - horizon) div stride + 1) AS earliest",
            "least(hour_no, hour_count - horizon) div stride AS latest",
        )
        .selectExpr(
            "*",
            "explode(if(earliest <= latest, sequence(int(earliest), int(latest)), NULL)) AS window_idx",
        )
        .selectExpr(
            *CASE_YEAR_KEY,
            *series,
            "layout",
            "window_idx",
            "int(hour_no - window_idx * stride) AS step_no",
            f"{hour_to_timestamp('weather_year', 'window_idx * stride')} AS window_start",
            "ts",
            *values,
        )
    )


def _select_cells_and_owners(
    cells: DataFrame, owners: DataFrame, kinds: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the cells of the sheets used by ``kinds`` and the owners of those kinds, both keyed by ``series``."""
    sheets = sorted({sheet for kind in kinds for sheet in SHEETS_BY_KIND[kind]})
    selected_cells = cells.filter(is_in("sheet", sheets)).selectExpr(
        "case_id",
        "series",
        "row_idx",
        "sheet = 'demand' AS is_demand",
        "sheet = 'budget' AS is_budget",
        "cell_value",
    )
    return selected_cells, owners.filter(is_in("kind", kinds)).selectExpr(
        "* EXCEPT (row_idx, resource)", "resource AS series"
    )


def _merge_column_bundles(bundles: Sequence[Run]) -> Run:
    """Concatenate one column's bundles into row numbers and values, sorted by row number."""
    return concat_runs(
        [(rows + np.arange(len(rows)), values) for rows, values in bundles]
    )


def _hydro_factors(
    variability: np.ndarray, budget: np.ndarray, hourly_budget: bool
) -> np.ndarray:
    """Return the hourly minimum if ``hourly_budget`` is set, else the series that is lower where they first differ."""
    if hourly_budget:
        return np.minimum(variability, budget)
    is_budget_lower = budget < variability
    return (
        budget
        if is_budget_lower[is_budget_lower | (budget > variability)][:1].any()
        else variability
    )


def _merge_hydro_budget(hourly: DataFrame) -> DataFrame:
    """Merge each hydro hour's budget row into its variability row, using windows that reuse the join's partitioning."""
    partition_cols = ["case_id", "series", "is_demand", "weather_year"]
    order_by = "hour_no, is_budget DESC"
    is_budget_lower_sql = (
        "min_by(budget < cell_value, if(budget <> cell_value, hour_no, NULL))"
    )
    budget_sql = (
        f"if(paired, lag(cell_value) {over(partition_cols, order_by)}, NULL) AS budget"
    )
    return (
        hourly.selectExpr(
            "*",
            f"lag(hour_no) {over(partition_cols, order_by)} = hour_no AS paired",
            budget_sql,
        )
        .filter("paired OR kind <> 'hydro'")
        .selectExpr(
            "*",
            f"{is_budget_lower_sql} {over(partition_cols, order_by, FRAME_WHOLE_PARTITION)} AS budget_wins",
        )
        .selectExpr(
            "* EXCEPT (paired, budget, budget_wins)",
            "if(budget_wins, 'budget', 'variability') AS chosen_sheet",
            "if(budget_wins, budget, cell_value) AS cf_yearly",
            "CASE WHEN budget < cell_value THEN budget WHEN budget >= cell_value THEN cell_value END AS cf_hourly_min",
        )
    )
