"""Select a small, weighted set of observed days that represents all weather years of a case."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, pandas_udf

from gridframe.functions.calendar import HOURS_PER_DAY
from gridframe.functions.expressions import exprs
from gridframe.keys import CASE_YEAR_KEY
from gridframe.operators.sequences import collect_complete_days


def select_representative_days(residual_df: DataFrame) -> DataFrame:
    """Cluster each case's d complete days into ceil(sqrt(d)) clusters by residual-load profile, using k-medoids.

    Regardless of the number of zones and units, Spark aggregates a case to 24 values per calendar day (1.6 MB for 23
    full years). Only this aggregate is sent to the task that runs the clustering.
    """

    @pandas_udf("chosen array<int>, distance array<double>, weight array<bigint>")
    def cluster_days(case_profiles: pd.Series) -> pd.DataFrame:
        clusterings = [
            _fit_k_medoids(profiles.reshape(-1, HOURS_PER_DAY))
            for profiles in case_profiles
        ]
        return pd.DataFrame(clusterings, columns=["chosen", "distance", "weight"])

    return (
        collect_complete_days(residual_df, CASE_YEAR_KEY, "residual_mw")
        .groupBy("case_id")
        .agg(
            *exprs(
                "sort_array(collect_list(struct(struct(weather_year, day_date) AS day, profile))) AS days"
            )
        )
        .select(
            "case_id",
            expr("days.day AS days"),
            cluster_days(expr("flatten(days.profile)")).alias("choice"),
        )
        .selectExpr("*", "posexplode(days) AS (i, day)")
        .selectExpr(
            "case_id",
            "day.*",
            "bigint(size(days)) AS day_count",
            "int(ceil(sqrt(size(days)))) AS group_count",
            "days[choice.chosen[i]].weather_year AS rep_year",
            "days[choice.chosen[i]].day_date AS rep_date",
            "choice.distance[i] AS distance_mw",
            "choice.weight[i] AS weight",
        )
    )


def _fit_k_medoids(days: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each day's medoid index, its distance to that medoid, and the number of days it represents.

    Farthest-point initialization preserves extreme days. A medoid is replaced only by a member that is strictly closer
    to the cluster centroid, so the total squared distance decreases until convergence.
    """
    medoids = [int(_squared_distances(days, days.mean(axis=0)).argmin())]
    min_distances = np.full(len(days), np.inf)
    while len(medoids) < math.ceil(math.sqrt(len(days))):
        min_distances = np.minimum(
            min_distances, _squared_distances(days, days[medoids[-1]])
        )
        min_distances[medoids] = -1
        medoids.append(int(min_distances.argmax()))

    seen_medoids = []
    while True:
        seen_medoids.append(medoids)
        labels = np.array(medoids)[
            np.argmin(
                [_squared_distances(days, days[medoid]) for medoid in medoids], axis=0
            )
        ]
        labels[medoids] = medoids
        new_medoids = [
            _find_medoid(days, np.flatnonzero(labels == medoid), medoid)
            for medoid in medoids
        ]
        if new_medoids in seen_medoids:
            return (
                labels,
                np.sqrt(_squared_distances(days, days[labels])),
                np.bincount(labels, minlength=len(days)),
            )
        medoids = new_medoids


def _find_medoid(days: np.ndarray, members: np.ndarray, current_medoid: int) -> int:
    distances = _squared_distances(days[members], days[members].mean(axis=0))
    return (
        int(members[distances.argmin()])
        if distances.min() < distances[members == current_medoid][0] * (1 - 1e-12)
        else current_medoid
    )


def _squared_distances(days: np.ndarray, other: np.ndarray) -> np.ndarray:
    return ((days - other) ** 2).sum(axis=1)
