"""Gauge colour bands of the current-conditions panel.

Ranges are half-open ``[from, to)``.  The gauge leaves 35 to 40 uncoloured, so a
value there (or below 0, or 100 and above) has no band.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# (from, to, label) of each coloured range of the gauge.
GAUGE_RANGES = ((0, 10, "0-10"), (10, 20, "10-20"), (20, 30, "20-30"), (30, 35, "30-35"), (40, 100, "40-100"))


def gauge_band(value: Column, ranges=GAUGE_RANGES) -> Column:
    """Label of the range holding ``value``, NULL outside every range."""
    out = None
    for low, high, label in ranges:
        test = (value >= F.lit(low)) & (value < F.lit(high))
        out = F.when(test, F.lit(label)) if out is None else out.when(test, F.lit(label))
    return out
