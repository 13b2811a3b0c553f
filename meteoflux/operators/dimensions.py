"""Joining readings to the device registry."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest registry broadcast to every task; beyond it the join shuffles and
# adaptive execution splits a hot device's partition.
MAX_BROADCAST_DEVICES = 2_000_000


def attach_devices(
    facts: DataFrame,
    devices: DataFrame,
    columns: Sequence[str],
    how: str = "left",
    max_broadcast_rows: int = MAX_BROADCAST_DEVICES,
) -> DataFrame:
    """Join ``columns`` of the registry onto ``facts`` by ``device_id``.

    The registry's size is measured first: one row per device is small, so it is
    broadcast when under ``max_broadcast_rows``, which keeps the fact side
    unshuffled and makes a hot device harmless.  A larger registry falls back
    to a shuffle join.
    """
    dim = devices.select("device_id", *columns)
    if dim.count() <= max_broadcast_rows:
        dim = F.broadcast(dim)
    return facts.join(dim, "device_id", how)
