"""Classification and scoring expressions of the risk and comparison views."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


HIGH_RISK, LOW_LOAD, NORMAL = "high_risk", "low_load", "normal"
OVERLOAD, UNDERLOAD, NO_HISTORY = "overload", "underload", "no_history"

# Advice printed for each ratio zone.
ADVICE = {
    HIGH_RISK: "reduce load and recover",
    LOW_LOAD: "build load progressively",
    NORMAL: "maintain load",
}
# Colour of each critical zone in the risk list.
ZONE_COLORS = {HIGH_RISK: "red", LOW_LOAD: "orange"}


def acute_chronic_ratio(acute: Column, chronic: Column) -> Column:
    """acute / chronic when chronic is positive, otherwise NULL."""
    return F.when(chronic > 0, acute / chronic)


def ratio_zone(ratio: Column, low, high) -> Column:
    """'high_risk' above ``high``, 'low_load' below ``low``, else 'normal'.

    Thresholds are strict and a NULL ratio is normal.
    """
    low_c = low if isinstance(low, Column) else F.lit(float(low))
    high_c = high if isinstance(high, Column) else F.lit(float(high))
    return (
        F.when(ratio > high_c, F.lit(HIGH_RISK))
        .when(ratio < low_c, F.lit(LOW_LOAD))
        .otherwise(F.lit(NORMAL))
    )


def zone_color(zone: Column) -> Column:
    return F.when(zone == HIGH_RISK, F.lit("red")).when(zone == LOW_LOAD, F.lit("orange"))


def zone_advice(zone: Column) -> Column:
    out = F.lit(ADVICE[NORMAL])
    return (
        F.when(zone == HIGH_RISK, F.lit(ADVICE[HIGH_RISK]))
        .when(zone == LOW_LOAD, F.lit(ADVICE[LOW_LOAD]))
        .otherwise(out)
    )


def zscore(value: Column, mean: Column, std: Column) -> Column:
    """(value - mean) / std when std > 0 and both operands exist."""
    return F.when(
        value.isNotNull() & mean.isNotNull() & (std > 0), (value - mean) / std
    )


def zscore_class(value: Column, mean: Column, std: Column, z: Column, threshold: float = 1.0) -> Column:
    """'no_history', 'overload', 'underload' or 'normal'; |z| = threshold is normal."""
    missing = value.isNull() | mean.isNull() | std.isNull() | (std == 0)
    return (
        F.when(missing, F.lit(NO_HISTORY))
        .when(z > threshold, F.lit(OVERLOAD))
        .when(z < -threshold, F.lit(UNDERLOAD))
        .otherwise(F.lit(NORMAL))
    )


def deviation_severity(value: Column, mean: Column, z: Column, z_class: Column) -> Column:
    """Score in [0, 1] of how far a value departs from its history.

    no_history 0.5; overload and underload min((|z| - 1) / 0.8, 1); normal
    with r = |value - mean| / mean (0 when mean is 0): above the mean
    0.65 + min(3r, 0.35), otherwise max(0.15, 0.45 - 2r).
    """
    r = F.when(mean != 0, F.abs(value - mean) / mean).otherwise(F.lit(0.0))
    extreme = F.least((F.abs(z) - 1.0) / 0.8, F.lit(1.0))
    normal = F.when(
        value > mean, 0.65 + F.least(3.0 * r, F.lit(0.35))
    ).otherwise(F.greatest(F.lit(0.15), 0.45 - 2.0 * r))
    return (
        F.when(z_class == NO_HISTORY, F.lit(0.5))
        .when((z_class == OVERLOAD) | (z_class == UNDERLOAD), extreme)
        .otherwise(normal)
    )


def band_low(mean: Column, std: Column) -> Column:
    """Lower band edge max(mean - std, 0), NULL unless both inputs exist."""
    return F.when(mean.isNotNull() & std.isNotNull(), F.greatest(mean - std, F.lit(0.0)))


def band_high(mean: Column, std: Column) -> Column:
    """Upper band edge mean + std, NULL unless both inputs exist."""
    return F.when(mean.isNotNull() & std.isNotNull(), mean + std)


def integer_label(col: Column) -> Column:
    """Number rounded half to even, printed without decimals; NULL stays NULL."""
    return F.when(col.isNotNull(), F.format_string("%.0f", F.rint(col) + F.lit(0.0)))


def two_decimals_label(col: Column) -> Column:
    """Number with exactly two decimals, ties to even on the decimal value as printed; NULL stays NULL.

    A negative number keeps its sign when it rounds to zero.
    """
    sign = F.when(col < 0, "-").otherwise("")
    return F.concat(sign, F.bround(F.abs(col).cast("decimal(38,18)"), 2).cast("decimal(38,2)").cast("string"))
