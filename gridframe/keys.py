"""Key columns that identify a row. Names and numbers are scoped to a case, so case keys start with ``case_id``."""

CASE_KEY = ["case_id"]
CASE_YEAR_KEY = ["case_id", "weather_year"]
CASE_WEEK_KEY = [*CASE_YEAR_KEY, "week"]
HOUR_KEY = [*CASE_YEAR_KEY, "ts"]

ZONE_KEY = ["case_id", "zone_no"]
ZONE_YEAR_KEY = [*CASE_YEAR_KEY, "zone_no"]
ZONE_WEEK_KEY = [*ZONE_YEAR_KEY, "week"]
ZONE_HOUR_KEY = [*HOUR_KEY, "zone_no"]

UNIT_KEY = ["case_id", "resource"]
UNIT_YEAR_KEY = [*CASE_YEAR_KEY, "resource"]
UNIT_HOUR_KEY = [*HOUR_KEY, "resource"]

LINE_KEY = ["case_id", "line_name"]
LINE_YEAR_KEY = [*CASE_YEAR_KEY, "line_name"]
LINE_HOUR_KEY = [*HOUR_KEY, "line_name"]

SERIES_KEY = ["case_id", "sheet", "series"]
SCHEDULE_VALUE_KEY = [*HOUR_KEY, "component", "quantity"]

RESULT_FOLDER_KEY = ["run_id", "folder"]
