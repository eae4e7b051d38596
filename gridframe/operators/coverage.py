"""Completeness checks of solver results against the study plan: expected, missing and unexpected values."""

from pyspark.sql import DataFrame

from gridframe.functions.calendar import week_index, weeks_between, whole_hours_between
from gridframe.functions.expressions import exprs, over
from gridframe.keys import CASE_KEY, CASE_YEAR_KEY, SCHEDULE_VALUE_KEY
from gridframe.operators.joins import hint_merge_join, union_by_name

_HOUR_NO = whole_hours_between("first_ts", "ts")


def build_study_plan(
    calendar: DataFrame, zones: DataFrame, routes: DataFrame
) -> DataFrame:
    """Return the calendar of the cases that have zones, with the number of values expected ``per_hour``."""
    route_counts = routes.groupBy("case_id").agg(*exprs("count(*) AS per_hour"))
    return (
        calendar.join(zones, CASE_KEY, "left_semi")
        .join(route_counts, CASE_KEY, "left")
        .fillna({"per_hour": 0})
    )


def match_values_to_plan(results: DataFrame, plan: DataFrame) -> DataFrame:
    """Add the planned ``hour_no`` to each current value; null if the value is missing, unmatched or not in the plan."""
    plan_weeks = plan.selectExpr(
        "*", f"explode({weeks_between('first_ts', 'last_ts')}) AS week"
    )
    is_expected = """mw IS NOT NULL AND variable <> 'unmatched' AND ts BETWEEN first_ts AND last_ts
                AND minute(ts) = 0 AND extract(SECOND FROM ts) = 0"""
    return (
        results.selectExpr("*", f"{week_index('ts')} AS week")
        .join(hint_merge_join(plan_weeks), [*CASE_YEAR_KEY, "week"], "left")
        .selectExpr(
            *SCHEDULE_VALUE_KEY,
            "mw",
            "per_hour",
            f"if({is_expected}, {_HOUR_NO}, NULL) AS hour_no",
        )
    )


def find_unexpected_values(matched_values: DataFrame) -> DataFrame:
    """Return the non-null values that the study plan does not expect."""
    return matched_values.filter("mw IS NOT NULL AND hour_no IS NULL").select(
        *SCHEDULE_VALUE_KEY, "mw"
    )


def year_coverage(matched_values: DataFrame, plan: DataFrame) -> DataFrame:
    """Compute completeness metrics for every planned or delivered weather year.

    Complete hours are ranked in order, and those whose rank equals their ``hour_no`` precede the first gap. This finds
    the gap without generating rows for missing hours.
    """
    hourly_counts = matched_values.groupBy(*CASE_YEAR_KEY, "hour_no").agg(
        *exprs("count(mw) AS present", "max(per_hour) AS wanted")
    )
    yearly_counts = (
        hourly_counts.selectExpr(
            "*", "hour_no IS NOT NULL AND present = wanted AS complete"
        )
        .selectExpr(
            "*",
            f"row_number() {over(CASE_YEAR_KEY, 'complete DESC, hour_no')} - 1 AS place",
        )
        .groupBy(*CASE_YEAR_KEY)
        .agg(
            *exprs(
                "sum(present) FILTER (WHERE hour_no IS NOT NULL) AS delivered",
                "sum(present) FILTER (WHERE hour_no IS NULL) AS stray",
                "count_if(complete) AS complete_hours",
                "count_if(complete AND hour_no = place) AS hours_before_gap",
            )
        )
    )
    count_cols = (
        "hour_count",
        "per_hour",
        "delivered",
        "stray",
        "complete_hours",
        "hours_before_gap",
    )
    return (
        union_by_name(plan, yearly_counts)
        .groupBy(*CASE_YEAR_KEY)
        .agg(
            *exprs(
                "max(first_ts) AS first_ts",
                *(f"coalesce(max({name}), 0) AS {name}" for name in count_cols),
            )
        )
        .selectExpr(
            *CASE_YEAR_KEY,
            """CASE WHEN first_ts IS NULL THEN 'unplanned' WHEN delivered = 0 THEN 'unsolved'
                    WHEN delivered < hour_count * per_hour THEN 'partial' ELSE 'complete' END AS status""",
            "hour_count * per_hour AS due_values",
            "delivered AS delivered_values",
            "due_values - delivered AS missing_values",
            "stray AS stray_values",
            "if(per_hour > 0, hour_count - complete_hours, 0) AS gap_hours",
            "if(gap_hours > 0, timestampadd(HOUR, hours_before_gap, first_ts), NULL) AS first_gap_ts",
        )
    )
