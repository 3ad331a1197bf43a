"""Plant standards: default rates, codes and targets used by the jobs."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Literal

# An eight-hour shift at an ideal rate of 30 units per hour.
PLANNED_MINUTES = 480.0
IDEAL_UNITS_PER_MINUTE = 0.5

# Daily shifts in chronological order.
SHIFTS = ("Day", "Night")

# Failure causes in order of precedence: tool wear, heat, power, overstrain, random.
FAILURE_CODES = ("TWF", "HDF", "PWF", "OSF", "RNF")
TOOL_WEAR_FAILURE = "TWF"
NO_FAILURE = "No Failure"

# OEE is green above the target, yellow above the red threshold, and red otherwise.
OEE_TARGET = 0.85
OEE_RED_THRESHOLD = 0.65

# Alert when downtime exceeds this fraction of planned time.
DOWNTIME_ALERT_THRESHOLD = 0.15


@dataclass(frozen=True)
class KpiTarget:
    """A threshold that a KPI is expected to meet."""

    kpi: str
    rule: Literal["at_least", "at_most", "above"]
    value: float


KPI_TARGETS = (
    KpiTarget("availability", "at_least", 0.90),
    KpiTarget("performance", "at_least", 0.95),
    KpiTarget("quality", "at_least", 0.99),
    KpiTarget("oee", "at_least", OEE_TARGET),
    KpiTarget("defect_rate", "at_most", 0.01),
    KpiTarget("downtime_ratio", "at_most", 0.10),
    KpiTarget("mom_change", "above", 0.0),
)

CALENDAR_YEAR = 2023
DEFAULT_SEED = 42
