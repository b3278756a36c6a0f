"""When a job watching a marker path would stop."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.config import MARKER_HORIZON, ORIGIN


def marker_stop_times(
    markers: DataFrame, start: datetime = ORIGIN, horizon: datetime = MARKER_HORIZON
) -> DataFrame:
    """Per exact marker path: the first moment in ``[start, horizon)`` a marker
    exists, whether one exists at ``start``, and the number of marker rows.

    A marker exists from ``created_ts`` until ``removed_ts`` (exclusive; null
    means never removed). The earliest existing moment of one marker inside the
    span is ``max(created_ts, start)`` when that is before both its removal and
    the horizon.
    """
    s, h = F.lit(start).cast("timestamp"), F.lit(horizon).cast("timestamp")
    first = F.greatest(F.col("created_ts"), s)
    alive = (first < h) & (F.col("removed_ts").isNull() | (first < F.col("removed_ts")))
    at_start = (F.col("created_ts") <= s) & (F.col("removed_ts").isNull() | (s < F.col("removed_ts")))
    return markers.groupBy("marker_path").agg(
        F.min(F.when(alive, first)).alias("stop_at"),
        F.max(at_start).alias("present_at_start"),
        F.count(F.lit(1)).alias("markers"),
    )

