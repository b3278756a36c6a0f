"""Batch and window clocks as exact integer column expressions.

A record's batch is ``floor((ts - origin) / interval)``. Sliding windows end at
multiples of the slide after the origin; the window ending ``e`` holds records
with ``e - length <= t < e``. Everything is computed on microseconds as bigint,
so no floating point touches a boundary.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewater.config import ORIGIN_US


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _origin_us(origin: datetime | int | None) -> int:
    if origin is None:
        return ORIGIN_US
    if isinstance(origin, datetime):
        return int(origin.timestamp() * 1_000_000)
    return int(origin)


def floor_div(a: Column, b: int) -> Column:
    """Floor division of a bigint column by a positive constant."""
    return ((a - F.pmod(a, F.lit(b))) / F.lit(b)).cast("bigint")


def micros_since(ts: str | Column, origin: datetime | int | None = None) -> Column:
    """Microseconds from the origin to ``ts``."""
    return F.unix_micros(_col(ts)) - F.lit(_origin_us(origin))


def batch_id(
    ts: str | Column, seconds: int, origin: datetime | int | None = None
) -> Column:
    """Zero-based fixed-interval batch of a timestamp."""
    return floor_div(micros_since(ts, origin), seconds * 1_000_000)


def batch_start(
    batch: str | Column, seconds: int, origin: datetime | int | None = None
) -> Column:
    """Start timestamp of a batch id."""
    return F.timestamp_micros(
        F.lit(_origin_us(origin)) + _col(batch) * F.lit(seconds * 1_000_000)
    )


def window_end_indexes(
    batch: str | Column, batch_seconds: int, length: int, slide: int
) -> Column:
    """Array of the windows holding a batch, as window-end indexes ``k`` where
    the window ends ``k * slide`` seconds after the origin.

    A batch ``[b*I, b*I + I)`` lies in the window ending ``e`` when
    ``e - length <= b*I`` and ``b*I + I <= e``. Length and slide must be
    multiples of the batch interval, so a batch never straddles a window edge.
    """
    if length % batch_seconds or slide % batch_seconds:
        raise ValueError("window length and slide must be multiples of the batch")
    if slide > length:
        raise ValueError("slide longer than the window length")
    start = _col(batch) * F.lit(batch_seconds)
    lo = -floor_div(-(start + F.lit(batch_seconds)), slide)  # ceil division
    hi = floor_div(start + F.lit(length), slide)
    return F.sequence(lo, hi)
