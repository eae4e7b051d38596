"""Build input tables for synthetic cases that are small enough to verify by hand."""

from collections import defaultdict
from pathlib import Path

from gridframe.sources.layout import PLAIN_HEAT_RATE, RESULT_FILES
from tests.tables import delivery_time, hour, write_tables

ABSENT = object()


class CaseBuilder:
    """Fluent builder for test cases. Rows are added to the most recently started case."""

    def __init__(self):
        self._tables = defaultdict(list)
        self._case_id = None

    def case(
        self,
        case_id,
        hours=4,
        years=1,
        carry=True,
        base=None,
        header=(PLAIN_HEAT_RATE,),
    ):
        self._case_id, self._columns, self._zone_count = case_id, defaultdict(int), 0
        settings = {
            "first_year": 1998,
            "last_year": 1997 + years,
            "hours_per_year": hours,
            "carry_rows": carry,
        }
        return self._add(
            "study_cases", **settings, base_case_id=base, thermal_header=header
        ).column("Voll", [1000])

    def row(self, table, **cells):
        """Append a row to ``table`` with the next ``row_idx`` for its source file."""
        file_key = {"case_id": self._case_id} | {
            key: cells[key] for key in ("kind", "sheet") if key in cells
        }
        return self._add(
            table,
            row_idx=1
            + sum(file_key.items() <= row.items() for row in self._tables[table]),
            **cells,
        )

    def column(self, series, values, sheet="demand"):
        self._columns[sheet] += 1
        for row_idx, value in enumerate(values, start=1):
            if value is not ABSENT:
                cell_key = {
                    "sheet": sheet,
                    "series": series,
                    "col_idx": self._columns[sheet],
                    "row_idx": row_idx,
                }
                self._add("series_cells", **cell_key, cell_value=value)
        return self

    def demand(self, *zone_demands):
        """Add one zone for each list of hourly demand values."""
        for values in zone_demands:
            self._zone_count += 1
            self.row("network_rows", network_zones="z", zone_name="zone")
            self.column(f"Demand_MW_z{self._zone_count}", values)
        return self

    def lines(self, *lines):
        """Set the case's lines, numbered from 1. Each is (start zone, end zone, MW, forward share, reverse share)."""
        case_rows = [
            row
            for row in self._tables["network_rows"]
            if row["case_id"] == self._case_id
        ]
        columns = (
            "network_lines",
            "start_zone",
            "end_zone",
            "line_max_flow_mw",
            "profile_forward",
            "profile_reverse",
        )
        for line_no, line in enumerate(lines, start=1):
            cells = dict(zip(columns, (line_no, *line)))
            if line_no <= len(case_rows):
                case_rows[line_no - 1].update(cells)
            else:
                self.row("network_rows", **cells)
        return self

    def unit(
        self, name, kind, mw, zone=1, mwh=None, factors=None, mover=None, **attributes
    ):
        self.row("resource_rows", kind=kind, resource=name, zone_no=zone, **attributes)
        self.row("capacity_rows", resource=name, endcap=mw, endenergycap=mwh)
        if mover:
            self.row("mapping_rows", sheet="mover", map_key=name, map_value=mover)
        return self.column(name, factors, "variability") if factors else self

    def feed(self, component, values, quantity="output", year=1998, start=0, attempt=1):
        for offset, mw in enumerate(values):
            if mw is not ABSENT:
                record = {
                    "weather_year": year,
                    "ts": hour(start + offset, year),
                    "component": component,
                    "mw": mw,
                }
                self._add(
                    "schedule_feed",
                    **record,
                    quantity=quantity,
                    attempt=attempt,
                    written_at=delivery_time(attempt),
                )
        return self

    def file(self, path, minute, revision=1):
        return self._add(
            "case_files",
            file_path=path,
            revision=revision,
            csv_text="",
            written_at=delivery_time(minute),
        )

    def result(self, folder, variable, header, lines, minute=0):
        """Add a result file for run 1. Each line is (hour offset or timestamp string, cells), or just cells for demand."""

        def format_line(time, cells):
            return f"{time if isinstance(time, str) else hour(time)},{cells}"

        body = lines if variable == "demand" else [format_line(*line) for line in lines]
        text = "\n".join(
            [header if variable == "demand" else f"DateTime,{header}", *body, ""]
        )
        record = {
            "run_id": 1,
            "folder": folder,
            "file_name": RESULT_FILES[variable],
            "csv_text": text,
        }
        return self._add("result_files", **record, written_at=delivery_time(minute))

    def write(self, folder: Path) -> str:
        return write_tables(folder, self._tables)

    def _add(self, table, **cells):
        self._tables[table].append({"case_id": self._case_id, **cells})
        return self
