"""Build the fleet: generators, storage and one pseudo-generator per zone whose output represents unserved demand.

``deduplicate_resources`` determines which rows are units. Each ``attach_*`` function adds one group of attributes and
keeps all other columns, so a query joins only the files it needs. The ``*_units`` functions produce the output schema
for each kind of unit.
"""

from pyspark.sql import DataFrame

from gridframe.functions.expressions import (
    exprs,
    sql_literal,
    sql_literal_list,
    is_in,
    over,
)
from gridframe.functions.numeric import safe_divide
from gridframe.keys import CASE_KEY, UNIT_KEY
from gridframe.operators.joins import union_by_name
from gridframe.operators.lookups import attach_fuel_price, attach_mapping
from gridframe.operators.rows import keep_first_per_key, keep_leading_rows
from gridframe.operators.timeseries import DEMAND_SERIES
from gridframe.sources.layout import PLAIN_HEAT_RATE, ROOFTOP_MARKER, UNSERVED_MARKER

# In order of precedence: a duplicate resource name resolves to the earliest kind.
RESOURCE_KINDS = ("thermal", "vre", "must_run", "hydro", "storage")
UNIT_KINDS = (*RESOURCE_KINDS, "unserved")
THERMAL_CLASS = ("thermal", "hydro", "unserved")

# Fixed attributes of the units that the case files do not describe in full.
UNSERVED_CAPACITY_MW = 1_000_000
UNSERVED_RAMP_PU_MIN = 1000
UNSERVED_PRIME_MOVER = "CC"
HYDRO_PRIME_MOVER = "CC"
ROOFTOP_PRIME_MOVER = "PVe"

MINUTES_PER_HOUR = 60

IS_SUPPORTED = (
    f"(kind <> 'must_run' OR contains(resource, {sql_literal(ROOFTOP_MARKER)}))"
)

_KIND_ORDER = f"array_position(array({sql_literal_list(UNIT_KINDS)}), kind)"
_PRECEDENCE_ORDER = f"{_KIND_ORDER}, row_idx"
_UNIT_NUMBER = f"row_idx * {len(UNIT_KINDS)} + {_KIND_ORDER} AS unit_no"
_UNSERVED_NAME = f"concat({sql_literal(UNSERVED_MARKER)}, '_', zone_no)"


def listed_rows(resource_rows: DataFrame) -> DataFrame:
    """Return the leading rows that form the unit list of each of the five resource files, with blanks and duplicates."""
    return keep_leading_rows(
        resource_rows.filter(is_in("kind", RESOURCE_KINDS)),
        "resource",
        ["case_id", "kind"],
    )


def deduplicate_resources(resource_rows: DataFrame) -> DataFrame:
    """Keep one listed row per resource name and add ``unit_no``, a cheaper key than the name within a case."""
    return keep_first_per_key(
        resource_rows.filter("resource IS NOT NULL"), UNIT_KEY, _PRECEDENCE_ORDER
    ).selectExpr("*", _UNIT_NUMBER)


def unserved_unit_names(zones: DataFrame) -> DataFrame:
    """Return the name of each zone's pseudo-generator, ``VoLL_<zone number>``, as ``resource``."""
    return zones.selectExpr("case_id", f"{_UNSERVED_NAME} AS resource")


def build_roster(resource_rows: DataFrame, network_rows: DataFrame) -> DataFrame:
    """Return the deduplicated resources plus a ``load`` row and a pseudo-generator for each zone.

    The pseudo-generator is omitted if a resource already has its name. Zones are treated as a sixth unit list, so that
    a single pass finds the end of every list.
    """
    zones = network_rows.selectExpr(
        "case_id",
        "'unserved' AS kind",
        "row_idx",
        "network_zones AS resource",
        "int(row_idx) AS zone_no",
    )
    unit_rows = union_by_name(
        resource_rows.filter(is_in("kind", RESOURCE_KINDS)), zones
    )
    kinds_expr = "array_compact(array(if(place = 1, kind, NULL), if(kind = 'unserved', 'load', NULL)))"
    return (
        keep_leading_rows(unit_rows, "resource", ["case_id", "kind"])
        .selectExpr(
            "* EXCEPT (resource)",
            f"if(kind = 'unserved', {_UNSERVED_NAME}, resource) AS resource",
        )
        .filter("resource IS NOT NULL")
        .selectExpr(
            "*",
            _UNIT_NUMBER,
            f"row_number() {over(UNIT_KEY, _PRECEDENCE_ORDER)} AS place",
        )
        .selectExpr("* EXCEPT (kind, place)", f"explode({kinds_expr}) AS kind")
    )


def assign_load_names(roster: DataFrame) -> DataFrame:
    """Name each load in ``roster`` after its demand column, so that every row joins to its time series by name."""
    return roster.withColumn(
        "resource", *exprs(f"if(kind = 'load', {DEMAND_SERIES}, resource)")
    )


def attach_capacity(units: DataFrame, capacity_rows: DataFrame) -> DataFrame:
    """Add ``capacity_mw`` and ``energy_mwh`` from each resource's first capacity row, even if its values are null."""
    capacities = capacity_rows.groupBy(*UNIT_KEY).agg(
        *exprs(
            "min_by(endcap, row_idx) AS built_mw",
            "min_by(endenergycap, row_idx) AS energy_mwh",
        )
    )
    return units.join(capacities, UNIT_KEY, "left").selectExpr(
        "* EXCEPT (built_mw)",
        f"if(kind = 'unserved', {UNSERVED_CAPACITY_MW}, built_mw) AS capacity_mw",
    )


def attach_prime_mover(units: DataFrame, mappings: DataFrame) -> DataFrame:
    """Add ``prime_mover``: fixed for hydro, rooftop and unserved units, looked up by name for the others."""
    return attach_mapping(
        units, mappings, "mover", "resource", "mapped_mover"
    ).selectExpr(
        "* EXCEPT (mapped_mover)",
        f"""CASE kind WHEN 'hydro' THEN {sql_literal(HYDRO_PRIME_MOVER)}
                      WHEN 'must_run' THEN {sql_literal(ROOFTOP_PRIME_MOVER)}
                      WHEN 'unserved' THEN {sql_literal(UNSERVED_PRIME_MOVER)}
                      ELSE mapped_mover END AS prime_mover""",
    )


def attach_heat_rate(units: DataFrame, cases: DataFrame, *case_cols: str) -> DataFrame:
    """Add the fuel curve's slope ``heat_rate`` and intercept ``no_load_fuel``, plus any extra ``case_cols``.

    The thermal file's header determines whether the plain or piecewise columns apply, per case and never per row.
    """
    is_plain_expr = (
        f"array_contains(thermal_header, {sql_literal(PLAIN_HEAT_RATE)}) AS plain"
    )
    return units.join(
        cases.selectExpr("case_id", is_plain_expr, *case_cols), CASE_KEY, "left"
    ).selectExpr(
        "* EXCEPT (plain)",
        "if(plain, heat_rate_mmbtu_per_mwh, pwfu_heat_rate_mmbtu_per_mwh_1) AS heat_rate",
        "if(plain, 0D, pwfu_fuel_usage_zero_load_mmbtu_per_h) AS no_load_fuel",
    )


def attach_marginal_cost(
    units: DataFrame, cases: DataFrame, prices: DataFrame, *case_cols: str
) -> DataFrame:
    """Add ``marginal_cost`` per MWh, the fuel columns it is derived from and any extra ``case_cols``.

    ``cases`` must include ``voll``. Thermal units incur only fuel cost, unserved demand is priced at the value of lost
    load, and rooftop output has a null cost.
    """
    return attach_fuel_price(
        attach_heat_rate(units, cases, "voll", *case_cols), prices
    ).selectExpr(
        "* EXCEPT (voll)",
        """CASE kind WHEN 'thermal' THEN heat_rate * fuel_price
                     WHEN 'unserved' THEN voll
                     WHEN 'must_run' THEN NULL
                     ELSE var_om_cost_per_mwh END AS marginal_cost""",
        "if(kind = 'storage', var_om_cost_per_mwh_in, NULL) AS charge_cost",
    )


def attach_operating_limits(units: DataFrame) -> DataFrame:
    """Add minimum output, per-minute ramp rates, minimum up/down times and startup cost. Requires ``capacity_mw``."""

    def limit_sql(source_expr: str, unserved_value: int) -> str:
        return f"CASE WHEN kind IN ('thermal', 'hydro') THEN {source_expr} WHEN kind = 'unserved' THEN {unserved_value} END"

    return units.selectExpr(
        "*",
        f"{limit_sql('min_power', 0)} AS min_pu",
        f"{limit_sql(f'ramp_up_percentage / {MINUTES_PER_HOUR}', UNSERVED_RAMP_PU_MIN)} AS ramp_up_pu_min",
        f"{limit_sql(f'ramp_dn_percentage / {MINUTES_PER_HOUR}', UNSERVED_RAMP_PU_MIN)} AS ramp_down_pu_min",
        "if(kind = 'thermal', up_time, NULL) AS up_time_h",
        "if(kind = 'thermal', down_time, NULL) AS down_time_h",
        "if(kind = 'thermal', start_cost_per_mw * capacity_mw, 0D) AS startup_cost",
    )


def thermal_units(
    resources: DataFrame, cases: DataFrame, mappings: DataFrame, prices: DataFrame
) -> DataFrame:
    """Return thermal generators with their fuel curve, costs and operating limits."""
    units = attach_prime_mover(
        attach_operating_limits(resources.filter("kind = 'thermal'")), mappings
    )
    units = attach_fuel_price(
        attach_mapping(units, mappings, "fuel", "fuel", "fuel_type"), prices
    )
    return attach_heat_rate(units, cases).selectExpr(
        *UNIT_KEY,
        "zone_no",
        "capacity_mw",
        "prime_mover",
        "fuel_type",
        "fuel_price",
        "heat_rate",
        "no_load_fuel",
        "heat_rate * fuel_price AS marginal_cost",
        "startup_cost",
        "min_pu",
        "ramp_up_pu_min",
        "ramp_down_pu_min",
        "up_time_h",
        "down_time_h",
    )


def renewable_units(resources: DataFrame, mappings: DataFrame) -> DataFrame:
    """Return curtailable wind and solar units, and fixed-output rooftop solar."""
    return attach_prime_mover(
        resources.filter("kind IN ('vre', 'must_run')"), mappings
    ).selectExpr(
        *UNIT_KEY,
        "kind",
        "zone_no",
        "capacity_mw",
        "kind = 'vre' AS curtailable",
        "prime_mover",
        "if(kind = 'vre', var_om_cost_per_mwh, NULL) AS marginal_cost",
        f"{IS_SUPPORTED} AS supported",
    )


def hydro_units(resources: DataFrame) -> DataFrame:
    """Return hydro plants, which are dispatched like thermal units with no startup cost."""
    return attach_operating_limits(resources.filter("kind = 'hydro'")).selectExpr(
        *UNIT_KEY,
        "zone_no",
        "capacity_mw",
        f"{sql_literal(HYDRO_PRIME_MOVER)} AS prime_mover",
        "min_pu",
        "min_pu * capacity_mw AS min_mw",
        "ramp_up_pu_min",
        "ramp_down_pu_min",
        "var_om_cost_per_mwh AS marginal_cost",
        "startup_cost",
    )


def storage_ratings(resources: DataFrame) -> DataFrame:
    """Return storage units with power and energy ratings, efficiencies and costs. The initial state of charge is 0."""
    return resources.filter("kind = 'storage'").selectExpr(
        *UNIT_KEY,
        "zone_no",
        "capacity_mw",
        "energy_mwh",
        f"{safe_divide('energy_mwh', 'capacity_mw')} AS duration_h",
        "0D AS initial_mwh",
        "eff_up AS eff_in",
        "eff_down AS eff_out",
        "var_om_cost_per_mwh_in AS charge_cost",
        "var_om_cost_per_mwh AS marginal_cost",
    )


def storage_units(ratings: DataFrame, mappings: DataFrame) -> DataFrame:
    """Add the mapped prime mover and technology to the output of ``storage_ratings``."""
    with_prime_mover = attach_mapping(
        ratings, mappings, "mover", "resource", "prime_mover"
    )
    return attach_mapping(
        with_prime_mover, mappings, "storage", "resource", "technology"
    )


def unit_registry(units: DataFrame, mappings: DataFrame, *extra_cols: str) -> DataFrame:
    """Project all units onto a common schema, plus any ``extra_cols``. ``units`` must include capacity and cost."""
    return attach_prime_mover(attach_operating_limits(units), mappings).selectExpr(
        *UNIT_KEY,
        "kind",
        f"if({is_in('kind', THERMAL_CLASS)}, 'thermal', kind) AS device_class",
        "zone_no",
        "capacity_mw",
        "prime_mover",
        "marginal_cost",
        "min_pu",
        "ramp_up_pu_min",
        "ramp_down_pu_min",
        *extra_cols,
    )


def unit_specifications(units: DataFrame, mappings: DataFrame) -> DataFrame:
    """Return every unit attribute a solver needs: ``unit_registry`` plus the fuel, cycling and storage columns."""
    units = attach_mapping(units, mappings, "fuel", "fuel", "fuel_type")
    units = attach_mapping(units, mappings, "storage", "resource", "technology")
    units = units.withColumnsRenamed({"eff_up": "eff_in", "eff_down": "eff_out"})
    cols_by_kind = {
        "thermal": (
            "fuel",
            "fuel_type",
            "fuel_price",
            "heat_rate",
            "no_load_fuel",
            "up_time_h",
            "down_time_h",
        ),
        "storage": ("technology", "energy_mwh", "eff_in", "eff_out", "charge_cost"),
    }
    kind_exprs = [
        f"if(kind = '{kind}', {name}, NULL) AS {name}"
        for kind, names in cols_by_kind.items()
        for name in names
    ]
    return unit_registry(units, mappings, "startup_cost", *kind_exprs)


def reserve_members(resources: DataFrame) -> DataFrame:
    """Return the units of each reserve service. A reserve share is used only as a flag, and all zones participate."""
    services = (
        "array(if(reg_max > 0, 'regulation', NULL), if(rsv_max > 0, 'reserves', NULL))"
    )
    return (
        resources.filter("kind <> 'must_run'")
        .selectExpr(
            "case_id", f"explode({services}) AS service", "resource", "kind", "zone_no"
        )
        .filter("service IS NOT NULL")
    )


def storage_reserve(resources: DataFrame) -> DataFrame:
    """Compute ``storage_mw`` per case: the regulation capacity that eligible storage units can provide while idle."""
    eligible_units = resources.filter(
        "kind = 'storage' AND reg_max > 0 AND capacity_mw > 0"
    )
    return eligible_units.groupBy("case_id").agg(
        *exprs("sum(capacity_mw) AS storage_mw")
    )


def fleet_diff(
    resources: DataFrame, cases: DataFrame, scenarios_per_task: int = 256
) -> DataFrame:
    """Return the units that each scenario adds, removes or changes relative to its direct base case.

    Many scenarios may share one base, so the join that replicates the base fleet is salted to avoid skew. The number of
    salts scales with the number of scenarios.
    """
    salt_counts = (
        cases.groupBy("base_case_id")
        .agg(*exprs(f"ceil(count(*) / {scenarios_per_task}) AS salts"))
        .join(cases.selectExpr("case_id AS base_case_id"), "base_case_id", "left_semi")
    )
    scenarios = cases.join(salt_counts, "base_case_id").selectExpr(
        "case_id", "base_case_id", "pmod(xxhash64(case_id), salts) AS salt"
    )
    unit_struct = "struct(kind, zone_no, capacity_mw, energy_mwh)"
    scenario_units = resources.selectExpr(*UNIT_KEY, f"{unit_struct} AS own").join(
        scenarios.drop("salt"), CASE_KEY
    )
    base_units = (
        resources.selectExpr(
            "case_id AS base_case_id", "resource", f"{unit_struct} AS base"
        )
        .join(
            salt_counts.selectExpr(
                "base_case_id", "explode(sequence(0, salts - 1)) AS salt"
            ),
            "base_case_id",
        )
        .join(scenarios, ["base_case_id", "salt"])
    )
    return (
        scenario_units.join(base_units, [*UNIT_KEY, "base_case_id"], "full")
        .filter("NOT own <=> base")
        .selectExpr(
            *UNIT_KEY,
            "base_case_id",
            "CASE WHEN base IS NULL THEN 'added' WHEN own IS NULL THEN 'removed' ELSE 'changed' END AS change_type",
            "coalesce(own.kind, base.kind) AS kind",
            "base.capacity_mw AS base_mw",
            "own.capacity_mw AS case_mw",
            "coalesce(own.capacity_mw, 0) - coalesce(base.capacity_mw, 0) AS delta_mw",
            "coalesce(own.energy_mwh, 0) - coalesce(base.energy_mwh, 0) AS delta_mwh",
        )
    )
