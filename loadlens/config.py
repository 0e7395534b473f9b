"""Parameters of the analyses and the metric list.

Every analysis takes its parameters explicitly; these dataclasses hold the
defaults a dashboard offers.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# The seven load metrics of the session table, in default analysis order.
METRICS: tuple[str, ...] = (
    "distance_total",
    "distance_over_16",
    "distance_over_25",
    "accel_distance",
    "decel_distance",
    "power_over_20",
    "power_over_55",
)

# Workbook cell columns of each metric, in metric order (landed sheet layout).
SHEET_METRIC_COLUMNS: dict[str, str] = {
    "distancia_total": "distance_total",
    "tot_16": "distance_over_16",
    "dis_25": "distance_over_25",
    "mts_acc_3": "accel_distance",
    "mts_dcc_3": "decel_distance",
    "pot_met_20_mts": "power_over_20",
    "pot_met_55_mts": "power_over_55",
}

# Original workbook headers of the seven metrics and the landed cell column each fills.
SHEET_METRIC_HEADERS: dict[str, str] = {
    "Distancia Total": "distancia_total",
    "Tot +16": "tot_16",
    "Dis +25": "dis_25",
    "Mts Acc +3": "mts_acc_3",
    "Mts Dcc -3": "mts_dcc_3",
    "Pot Met +20 Mts": "pot_met_20_mts",
    "Pot Met +55 Mts": "pot_met_55_mts",
}

# Workbook headers of the four session columns and their landed cell columns.
SHEET_KEY_HEADERS: dict[str, str] = {"Fecha": "fecha", "Atleta": "atleta", "Turno": "turno", "MD": "md"}

# Spanish weekday names, Monday first, as printed on session reports.
WEEKDAYS_ES: tuple[str, ...] = (
    "Lunes", "Martes", "Miércoles", "Jueves", "Viernes", "Sábado", "Domingo",
)

# Display labels of the two normalised shifts.
SHIFT_LABELS: dict[str, str] = {"M": "Mañana", "T": "Tarde"}

# Workbook headers every staff workbook must carry, in this order.
WORKBOOK_REQUIRED: tuple[str, ...] = ("Fecha", "Atleta", "Turno", "MD")

# Headers every device export must carry, in this order.
DEVICE_REQUIRED: tuple[str, ...] = ("timestamp", "player", "session", "period", "md_label")


def span_weeks(days: int) -> int:
    """Smoothing span in weeks for a span given in days: max(round(days / 7), 1)."""
    return max(int(round(days / 7)), 1)


def alpha_for_span(span: int) -> float:
    """Smoothing factor of an exponentially weighted average of the given span."""
    return 2.0 / (span + 1.0)


@dataclass(frozen=True)
class AcrParams:
    """Acute:chronic workload ratio settings."""

    acute_days: int = 7
    chronic_days: int = 21
    low: float = 0.8
    high: float = 1.3
    cutoff: dt.datetime | None = None

    @property
    def acute_span(self) -> int:
        return span_weeks(self.acute_days)

    @property
    def chronic_span(self) -> int:
        return span_weeks(self.chronic_days)

    @property
    def min_weeks(self) -> int:
        return max(self.acute_span, self.chronic_span)


@dataclass(frozen=True)
class ComparisonParams:
    """Latest-session comparison settings."""

    seasons: tuple[int, ...] = (2024, 2025)
    cutoff: dt.datetime | None = None
    z_threshold: float = 1.0
    recent_rows: int = 4
    excluded: tuple[str, ...] = field(default_factory=tuple)
