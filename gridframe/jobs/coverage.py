"""Check the coverage of delivered solver results against the full study plan."""

from pyspark.sql import DataFrame

from gridframe.operators import coverage, schedule
from gridframe.plans.solved import SolvedStudy
from gridframe.sources.stored import publish_all
from gridframe.workspace import materialize


def check_coverage(study: SolvedStudy, out_dir: str) -> DataFrame:
    """Return the completeness of each planned or delivered weather year.

    Unsolved and partial years are written to the ``open_years`` table. Values that match no planned case, hour or
    component are written to ``stray_values``.
    """
    routes = materialize(
        study.routes.select(*schedule.ROUTE_KEY, "variable", "kind", "zone_no")
    )
    plan = materialize(
        coverage.build_study_plan(study.model.calendar, study.model.zones, routes)
    )
    matched_values = materialize(
        coverage.match_values_to_plan(
            schedule.split_results(study.current, routes), plan
        )
    )
    coverage_by_year = materialize(coverage.year_coverage(matched_values, plan))
    incomplete_years = coverage_by_year.filter("status IN ('unsolved', 'partial')")
    publish_all(
        {
            "open_years": incomplete_years,
            "stray_values": coverage.find_unexpected_values(matched_values),
        },
        out_dir,
    )
    return coverage_by_year
