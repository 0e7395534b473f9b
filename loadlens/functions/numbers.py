"""Numeric cleaning expressions for load values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadlens.functions.text import strip_edges

# A plain decimal: optional leading minus, digits with a point or one comma
# as decimal mark, optional exponent. Rejects NaN, infinities and suffixes.
PLAIN_DECIMAL = r"^-?([0-9]+([.,][0-9]*)?|[.,][0-9]+)([eE][-+]?[0-9]+)?$"


def nan_to_null(col: Column) -> Column:
    """NaN becomes NULL so that comparisons and averages skip it."""
    return F.when(~F.isnan(col), col)


def parse_decimal(text: Column) -> Column:
    """Double from a text cell, or NULL when the cell is not a plain decimal."""
    trimmed = strip_edges(text)
    value = F.regexp_replace(trimmed, ",", ".").try_cast("double")
    return F.when(trimmed.rlike(PLAIN_DECIMAL) & (F.abs(value) < float("inf")), value)


def valid_load(value: Column) -> Column:
    """A load usable in weekly sums: present and not negative (zero kept)."""
    return value.isNotNull() & ~F.isnan(value) & (value >= 0)


def round_half_even(col: Column, places: int) -> Column:
    """Round to ``places`` decimals, ties to even on the scaled value."""
    scale = float(10**places)
    return F.rint(col * scale) / scale
