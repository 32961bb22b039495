"""Lenient text-to-number coercion and null-aware sums.

Holdings exports carry their measures as free text: plain numbers, but also
``n/a``, ``NaN``, thousands separators, percent signs and outer spaces.  A
value counts as a number only when the whole text (after outer ASCII white
space) is an optional sign and a decimal number with an optional exponent, or
``inf``/``infinity`` in any case.  Everything else becomes SQL ``NULL``, so the
result is never NaN and never raises under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from holdings_engine import MEASURES

# Outer white space is ASCII only: tab, line feed, vertical tab, form feed,
# carriage return and space.  The same pattern works in Spark (Java) and RE2;
# `\z` anchors at the very end, where Java's `$` would also match before a
# final line break.
NUMBER_PATTERN = (
    r"^[\t\n\x0B\f\r ]*[+-]?((\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|(?i:inf(inity)?))[\t\n\x0B\f\r ]*\z"
)


def number_from_text(text: Column) -> Column:
    """The double written by ``text``, or null when it is not a plain number.

    The regular expression guards ``try_cast``, which alone would accept Java
    literals such as ``10d`` or ``0x1p3`` and would turn ``NaN`` into a NaN.
    """
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def null_if_nan(value: Column) -> Column:
    """Map NaN to null so that sums and means skip it."""
    return F.when(~F.isnan(value), value)


def to_number(df: DataFrame, name: str) -> Column:
    """Coerce column ``name`` of ``df`` to a NaN-free double, whatever its type."""
    dtype = df.schema[name].dataType
    column = F.col(name)
    if isinstance(dtype, StringType):
        return number_from_text(column)
    if isinstance(dtype, NumericType):
        return null_if_nan(column.cast("double"))
    return number_from_text(column.cast("string"))


def coerce_measures(df: DataFrame, measures: tuple[str, ...] = MEASURES) -> DataFrame:
    """Replace each measure column by its number, keeping column order.

    A missing measure is an error, as in the export format it is required.
    """
    missing = [m for m in measures if m not in df.columns]
    if missing:
        raise ValueError(f"holdings lack measure columns: {missing}")
    return df.withColumns({m: to_number(df, m) for m in measures})


def sum0(column: Column | str) -> Column:
    """Sum that gives 0 instead of null for an empty or all-null group."""
    return F.coalesce(F.sum(column), F.lit(0.0))
