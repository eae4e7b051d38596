"""Join and union helpers for combining hourly data with dimension tables (units, zones, lines) or other hourly data."""

from functools import reduce

from pyspark.sql import DataFrame


def hint_merge_join(dimension_df: DataFrame) -> DataFrame:
    """Hint a sort-merge join on the dimension side of a one-to-many join with hourly rows, so both sides can spill.

    Without the hint, Spark underestimates well-compressed hourly files, overestimates joined dimension tables, and
    broadcasts the hourly side. Both sides grow with the data, so neither should be broadcast or held in a hash table.
    """
    return dimension_df.hint("merge")


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null.

    Aggregating the union by a common key replaces several outer joins with a single shuffle.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
