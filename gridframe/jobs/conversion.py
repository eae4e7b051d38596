"""Convert raw case folders into stored grid models, rejecting cases that fail validation."""

from pyspark.sql import DataFrame

from gridframe.functions.expressions import exprs
from gridframe.functions.numeric import total
from gridframe.jobs.ingest import ingest_cases
from gridframe.keys import UNIT_HOUR_KEY, ZONE_HOUR_KEY
from gridframe.operators import fleet, network, validation
from gridframe.operators.joins import union_by_name
from gridframe.plans.model import GridModel
from gridframe.sources.case_files import RawCases, find_missing_files
from gridframe.sources.stored import (
    StoredTable,
    estimate_case_buckets,
    cluster_for_write,
    publish_all,
)
from gridframe.sources.tables import Tables

_HOURLY_TABLES = ("load", "availability", "requirement")


def ingest_and_validate_cases(
    raw_cases: RawCases, settings: DataFrame, out_dir: str, hourly_budget: bool = False
) -> tuple[GridModel, DataFrame]:
    """Ingest and validate all cases, returning the model of the valid cases and the validation status of every case.

    Writes the ingested tables under ``inputs/``, and the tables ``findings`` and ``verdicts``.
    """
    inputs = ingest_cases(raw_cases, f"{out_dir}/inputs", settings)
    file_findings = validation.file_findings(
        find_missing_files(inputs["file_account"]),
        inputs["missing_columns"],
        inputs["unreadable_numbers"],
    )
    return validate_and_filter_model(
        GridModel(Tables(inputs.__getitem__), hourly_budget), file_findings, out_dir
    )


def validate_and_filter_model(
    model: GridModel, file_findings: DataFrame, out_dir: str
) -> tuple[GridModel, DataFrame]:
    """Run the validation step of ``ingest_and_validate_cases`` on already parsed cases and their ``file_findings``."""
    spark = file_findings.sparkSession
    model = model.with_stored_entities()
    findings = validation.combine_findings({"files": file_findings}).unionByName(
        model.findings
    )
    findings = StoredTable(spark, f"{out_dir}/findings").publish(
        findings.hint("rebalance", "case_id")
    )
    case_status = StoredTable(spark, f"{out_dir}/verdicts").publish(
        validation.summarize_case_status(model.cases, findings)
    )
    return model.restricted_to(case_status.filter("status = 'converted'")), case_status


def build_model_tables(model: GridModel) -> dict[str, DataFrame]:
    """Build the input tables for a dispatch solver, keyed by table name."""
    return {
        "availability": model.availability.selectExpr(
            *UNIT_HOUR_KEY, "kind", "zone_no", "cf", "available_mw"
        ),
        "load": model.loads.selectExpr(*ZONE_HOUR_KEY, "load_name", "demand_mw"),
        "requirement": model.requirement,
        "units": fleet.unit_specifications(model.priced_units, model.mappings),
        "reserve_members": fleet.reserve_members(model.resources),
        "zones": model.zones,
        "lines": model.named_lines,
        "interchanges": model.limits,
        "interfaces": network.build_interfaces(model.tables["flow_group_rows"]),
        "interface_members": model.interface_members,
    }


def convert_cases(
    raw_cases: RawCases, settings: DataFrame, out_dir: str, hourly_budget: bool = False
) -> DataFrame:
    """Write the model of every valid case under ``model/``, and return one summary row per input case."""
    model, case_status = ingest_and_validate_cases(
        raw_cases, settings, out_dir, hourly_budget
    )
    partition_columns = dict.fromkeys(_HOURLY_TABLES, ["weather_year"])
    num_buckets = estimate_case_buckets(model.cells)
    tables = {
        name: cluster_for_write(df, num_buckets, *partition_columns.get(name, []))
        for name, df in build_model_tables(model).items()
    }
    return _summary(
        case_status,
        publish_all(tables, f"{out_dir}/model", partition_columns, num_buckets),
    )


def _summary(case_status: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Compute per-case metrics in a single aggregation over a union in which each table contributes its own columns."""
    combined = union_by_name(
        case_status.selectExpr(
            "case_id", "status = 'converted' AS converted", "finding_count"
        ),
        tables["zones"].selectExpr("case_id", "true AS zone"),
        tables["interchanges"].selectExpr("case_id", "true AS line", "forward_mw"),
        tables["units"].selectExpr(
            "case_id", "kind = 'thermal' AS thermal", "marginal_cost"
        ),
        tables["interfaces"].selectExpr("case_id", "true AS interface"),
        tables["reserve_members"].selectExpr(
            "case_id", "service = 'regulation' AS regulating"
        ),
        tables["load"].selectExpr("case_id", "demand_mw"),
        tables["availability"].selectExpr("case_id", "available_mw"),
        tables["requirement"].selectExpr("case_id", "requirement_mw"),
    )
    metrics = {
        "zone_count": "count(zone)",
        "line_count": "count(line)",
        "unit_count": "count(thermal)",
        "interface_count": "count(interface)",
        "regulation_count": "count_if(regulating)",
        "forward_mw": total("forward_mw"),
        "mean_thermal_cost": "avg(marginal_cost) FILTER (WHERE thermal)",
        "demand_mwh": total("demand_mw"),
        "available_mwh": total("available_mw"),
        "requirement_mwh": total("requirement_mw"),
    }
    return combined.groupBy("case_id").agg(
        *exprs(
            "if(max(converted), 'converted', 'rejected') AS status",
            "max(finding_count) AS finding_count",
            *(
                f"if(max(converted), {agg_expr}, NULL) AS {name}"
                for name, agg_expr in metrics.items()
            ),
        )
    )
