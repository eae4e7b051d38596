"""Reading physical plans."""

import re

from pyspark.sql import DataFrame


def plan_of(rows: DataFrame) -> str:
    """The physical plan as a tree of text."""
    return rows._jdf.queryExecution().executedPlan().toString()


def find_downstream_operators(plan: str, pattern: str) -> list[list[str]]:
    """For each line of ``plan`` that matches ``pattern``, the operators that its rows then pass through."""
    found, open_steps = [], []
    for line in filter(str.strip, plan.splitlines()):
        step = re.search(r"[A-Z]\w+", line)
        open_steps = [
            (indent, name) for indent, name in open_steps if indent < step.start()
        ]
        if re.search(pattern, line):
            found.append([name for _, name in reversed(open_steps)])
        open_steps.append((step.start(), step[0]))
    return found
