"""Validation of measure values that arrive as JSON numbers or as text.

A measure is valid when its text, trimmed of white space (including carriage
returns), is a plain decimal number with optional sign, fraction and exponent,
and its magnitude is below ``MAX_ABS``.  Booleans, ``nan``, ``inf``, ``1_0``,
``21f``, ``21,5`` and the empty string are invalid.  The magnitude bound keeps a
huge but finite value from overflowing the temperature bin downstream.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal: optional sign, digits with an optional fraction (or a bare
# fraction), and an optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
MAX_ABS = 1e9

# Reasons a reading is quarantined, in the order they are tested.
MALFORMED = "malformed_json"
MISSING = "missing_measure"
INVALID = "invalid_measure"


# ASCII white space trimmed around a measure: blank, tab, line feed, vertical
# tab, form feed and carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def strip_space(c: Column) -> Column:
    """Trim every kind of ASCII white space, not only blanks."""
    return F.btrim(c, F.lit(WHITE_SPACE))


def measure_value(raw: Column) -> Column:
    """The measure as a double, or NULL when ``raw`` is absent or not valid."""
    text = strip_space(raw)
    number = F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
    return F.when(F.abs(number) < F.lit(MAX_ABS), number)


def measure_problem(raw: Column) -> Column:
    """``missing_measure`` for an absent value, ``invalid_measure`` for a bad one."""
    return F.when(raw.isNull(), F.lit(MISSING)).when(
        measure_value(raw).isNull(), F.lit(INVALID)
    )


def reject_reason(
    parsed_ok: Column,
    temperature_raw: Column,
    humidity_raw: Column,
    temperature: Column | None = None,
    humidity: Column | None = None,
) -> Column:
    """First failing check of a record: malformed, then missing, then invalid.

    ``temperature`` and ``humidity`` are the already validated values when the
    caller has them, so the validation is not evaluated twice.
    """
    temperature = measure_value(temperature_raw) if temperature is None else temperature
    humidity = measure_value(humidity_raw) if humidity is None else humidity
    return (
        F.when(~parsed_ok, F.lit(MALFORMED))
        .when(temperature_raw.isNull() | humidity_raw.isNull(), F.lit(MISSING))
        .when(temperature.isNull() | humidity.isNull(), F.lit(INVALID))
    )


def split_valid(df):
    """``(valid, rejected)``: rows without and with a ``reject_reason``; together they are the input."""
    return df.filter(F.col("reject_reason").isNull()), df.filter(F.col("reject_reason").isNotNull())
