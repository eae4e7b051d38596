"""Split a table of historical deliveries into batches in arrival order."""

from pyspark.sql import DataFrame

DEFAULT_BATCHES = 3


def split_into_batches(
    deliveries: DataFrame, max_batches: int = DEFAULT_BATCHES
) -> list[DataFrame]:
    """Split ``deliveries`` by ``written_at`` into at most ``max_batches`` similarly sized batches that cover all rows."""
    percentiles = ", ".join(f"{i}D / {max_batches}" for i in range(1, max_batches + 1))
    end_times = deliveries.selectExpr(
        f"percentile_approx(unix_seconds(written_at), array({percentiles}), 100)"
    ).first()[0]
    boundaries = [
        f"timestamp_seconds({end_time + 1})"
        for end_time in sorted(set(end_times or []))[:-1]
    ]
    lower_bounds = ["true", *(f"written_at >= {boundary}" for boundary in boundaries)]
    upper_bounds = [*(f"written_at < {boundary}" for boundary in boundaries), "true"]
    return [
        deliveries.filter(f"{lower} AND {upper}")
        for lower, upper in zip(lower_bounds, upper_bounds)
    ]
