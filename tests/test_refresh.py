"""Test that an incremental refresh matches a full ingest, writes only changed data and recovers from interruption."""

from pathlib import Path

import pytest

from gridframe.cli import main
from gridframe.jobs.ingest import ingest_cases
from gridframe.jobs.refresh import BLOCK_ROWS, CaseStore
from gridframe.operators.rows import keep_first_per_key
from gridframe.plans.model import GridModel
from gridframe.queries.statements import get_statement
from gridframe.sources.case_files import FILE_KEY, SHEET_PATHS, RawCases
from gridframe.sources.layout import CAPACITY_PATH, FIELDS
from gridframe.sources.stored import MergedTable
from gridframe.sources.tables import read_table, get_schema_ddl
from tests import example_case
from tests.comparison import assert_same_rows, run_sql
from tests.tables import delivery_time, create_df, collect_rows, collect_series

DEMAND, FUELS, VARIABILITY = (
    SHEET_PATHS[sheet] for sheet in ("demand", "fuels", "variability")
)
SETTINGS_SCHEMA = "case_id bigint, first_year int, last_year int, hours_per_year int, carry_rows boolean"


def run_refresh(
    spark,
    store: CaseStore,
    revision: int,
    *cases: dict[str, str],
    hours_per_year: int = 2,
) -> list[tuple]:
    """Refresh cases 0, 1, ... (three weather years each) and return the report without path and revision columns."""
    files = [
        (i, path, revision, text, delivery_time(0))
        for i, case in enumerate(cases)
        for path, text in case.items()
    ]
    settings = create_df(
        spark,
        SETTINGS_SCHEMA,
        [(i, 1998, 2000, hours_per_year, True) for i in range(len(cases))],
    )
    report = store.refresh(
        RawCases.from_deliveries(create_df(spark, get_schema_ddl("case_files"), files)),
        settings,
    )
    return collect_rows(report.drop("file_path", "old_revision", "new_revision"))


def list_files(directory: Path) -> set[Path]:
    return {path for path in directory.rglob("*") if path.is_file()}


def test_refresh_matches_full_ingest_and_is_idempotent(spark, mixed_dir, tmp_path):
    files = read_table(spark, mixed_dir, "case_files")
    settings = read_table(spark, mixed_dir, "study_cases")
    first = RawCases.from_deliveries(keep_first_per_key(files, FILE_KEY, "revision"))
    latest = RawCases.from_deliveries(files)
    CaseStore(spark, f"{tmp_path}/store").refresh(first, settings)
    store = CaseStore(spark, f"{tmp_path}/store")
    stale_count = (
        store.refresh(latest, settings).selectExpr("sum(stale_years)").first()[0]
    )
    assert store.stale_years().count() == stale_count > 0

    files_before = list_files(tmp_path)
    assert (
        store.refresh(latest, settings).isEmpty()
        and store.refresh(first, settings).isEmpty()
    )
    assert list_files(tmp_path) == files_before

    refreshed = store.tables(settings)
    ingested = ingest_cases(latest, f"{tmp_path}/full", settings)
    for table in ("series_cells", *FIELDS):
        assert_same_rows(refreshed[table].toArrow(), ingested[table].toArrow())
    assert collect_rows(refreshed["study_cases"]) == collect_rows(
        ingested["study_cases"]
    )
    assert_same_rows(
        store.file_findings().toArrow(),
        run_sql(mixed_dir, get_statement("validate_case_files")),
    )


def test_refresh_reports_row_changes_and_stale_years(spark, tmp_path):
    base_csv = "a,b\n1,1\n2,\n3,3\n4,4\n5,5\n6,6\n"
    reformatted_csv = (
        '\N{BYTE ORDER MARK}"a",b\r\n"1",1,spare\r\n\r\n2\n3,3\n4,4\n5,5\n6,6'
    )
    edits = [
        (VARIABILITY, reformatted_csv, False, 0, 0, 0, 6, None, 0),
        (
            VARIABILITY,
            base_csv.replace("1,1", "1.0,1").replace("6,6", "6,"),
            False,
            0,
            0,
            2,
            4,
            1,
            2,
        ),
        (VARIABILITY, base_csv + "7,7\n", False, 1, 0, 0, 6, 7, 0),
        (VARIABILITY, base_csv.replace("5,5\n", ""), False, 0, 1, 1, 4, 5, 1),
        (VARIABILITY, base_csv.replace("b", "B"), True, 0, 0, 6, 0, 1, 3),
        (VARIABILITY, "", True, 0, 6, 0, 0, 1, 3),
        (DEMAND, base_csv.replace("1,1", "9,1"), False, 0, 0, 1, 5, 1, 3),
        (FUELS, base_csv + ",\n", False, 1, 0, 0, 6, 7, 3),
        (CAPACITY_PATH, base_csv.replace("2,", ",2"), False, 0, 0, 1, 5, 2, 3),
    ]
    store = CaseStore(spark, str(tmp_path))
    run_refresh(spark, store, 1, *({path: base_csv} for path, *_ in edits))
    assert store.stale_years().isEmpty()
    report = run_refresh(spark, store, 2, *({path: text} for path, text, *_ in edits))
    assert report == [
        (case_id, *expected) for case_id, (_, _, *expected) in enumerate(edits)
    ]
    stale = store.stale_years().filter("case_id < 4")
    assert collect_rows(stale, "case_id", "weather_year") == [
        (1, 1998),
        (1, 2000),
        (3, 2000),
    ]
    assert collect_rows(
        store.tables()["series_cells"].groupBy("case_id").count().filter("count <> 12")
    ) == [
        (2, 14),
        (3, 10),
        (7, 14),
    ]


def test_refresh_writes_only_changed_blocks_and_is_atomic(spark, tmp_path, monkeypatch):
    def build_demand_case(*changed_rows, row_count=8760):
        return {
            DEMAND: "z1\n"
            + "".join(
                f"{5 if row in changed_rows else 1}\n"
                for row in range(1, row_count + 1)
            )
        }

    def get_count_and_sum():
        return collect_rows(
            store.tables()["series_cells"], "count(*)", "sum(cell_value)"
        )

    def fail_on_hash_tree_merge(table, rows):
        if table.path.endswith("hash_tree"):
            raise ConnectionError
        original_merge(table, rows)

    store = CaseStore(spark, str(tmp_path))
    original_merge = MergedTable.merge
    run_refresh(spark, store, 1, build_demand_case())
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(MergedTable, "merge", fail_on_hash_tree_merge)
        run_refresh(spark, store, 2, build_demand_case(4000), hours_per_year=3000)
    assert get_count_and_sum() == [(8760, 8760)] and store.stale_years().isEmpty()

    paths_before = set(tmp_path.glob("series_cells/*"))
    assert run_refresh(
        spark, store, 2, build_demand_case(4000), hours_per_year=3000
    ) == [(0, False, 0, 0, 1, 8759, 4000, 1)]
    (new_path,) = set(tmp_path.glob("series_cells/*")) - paths_before
    assert spark.read.parquet(str(new_path)).count() == BLOCK_ROWS
    assert get_count_and_sum() == [(8760, 8764)] and collect_rows(
        store.stale_years(), "weather_year"
    ) == [(1999,)]

    run_refresh(spark, store, 3, build_demand_case(row_count=200))
    assert get_count_and_sum() == [(200, 200)]
    assert run_refresh(spark, store, 4, build_demand_case()) == [
        (0, False, 8560, 0, 0, 200, 201, 0)
    ]
    assert get_count_and_sum() == [(8760, 8760)]


def test_cli_refreshes_an_edited_case_folder(spark, tmp_path, capsys):
    for revision, files in enumerate(
        [
            example_case.CASE_TEXTS,
            example_case.case_with_edit(CAPACITY_PATH, "oil_s,50", "oil_s,70"),
        ]
    ):
        capsys.readouterr()
        case_dir = example_case.write_folder(tmp_path / "base", files)
        assert (
            main(
                [
                    "refresh",
                    case_dir,
                    "--out",
                    f"{tmp_path}/store",
                    "--revision",
                    str(revision),
                ]
            )
            == 0
        )
    stdout = capsys.readouterr().out
    assert stdout.count(".csv") == 1 and CAPACITY_PATH in stdout
    capacities = CaseStore(spark, f"{tmp_path}/store").tables()["capacity_rows"]
    assert collect_rows(capacities.filter("resource = 'oil_s'"), "endcap") == [(70,)]


def test_dispatch_is_recomputed_only_for_stale_years(spark, tmp_path):
    store = CaseStore(spark, str(tmp_path))
    settings = create_df(spark, SETTINGS_SCHEMA, [(0, 1998, 2000, 2, True)])
    run_refresh(spark, store, 1, example_case.CASE_TEXTS)
    run_refresh(
        spark, store, 2, example_case.case_with_edit(VARIABILITY, "3,0.25", "3,0.5")
    )
    schedule = GridModel(store.tables(settings)).for_years(store.stale_years()).dispatch
    assert collect_series(
        schedule.filter("resource = 'wind_n'"), "weather_year", "offer_mw"
    ) == {1999: [40, 60]}
