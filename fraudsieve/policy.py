"""Operating policy: thresholds, limits and routing text set by the fraud team."""

from __future__ import annotations

from typing import NamedTuple

SEED = 42

# Training data quantiles used as outlier cutoffs for amounts and signals.
AMOUNT_QUANTILES = {"amount_micro": 0.05, "amount_high": 0.95, "amount_very_high": 0.99}
TAIL_QUANTILE = 0.99

# The hours of the day that count as off-hours.
NIGHT_HOURS = (23, 0, 1, 2, 3, 4)

# The production alert threshold, the candidates for threshold tuning, and the minimum
# precision needed to justify analyst review.
OPERATING_THRESHOLD = 0.5
CANDIDATE_THRESHOLDS = (0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)
PRECISION_FLOOR = 0.4

# Maximum thresholds (inclusive) for the "Aggressive" and "Balanced" monitoring modes.
MAX_AGGRESSIVE_THRESHOLD = 0.3
MAX_BALANCED_THRESHOLD = 0.5

# Number of top alerts to list, and number of payments the team can review per day.
TOP_ALERTS = 100
DAILY_CAPACITY = 100

# Candidate review capacities, as fractions of all payments.
ALERT_BUDGETS = (0.001, 0.005, 0.01, 0.02, 0.05)


class RiskBand(NamedTuple):
    """A score range from ``floor`` up to the next band, with its review priority and recommended action."""

    name: str
    floor: float
    priority: str
    action: str


# The four risk bands, with the priority and recommended action shown to investigators.
CRITICAL = RiskBand(
    "Critical", 0.9, "Immediate", "Escalate for immediate manual review"
)
HIGH = RiskBand(
    "High", 0.7, "Same Day", "Review account activity and transaction context"
)
MEDIUM = RiskBand("Medium", 0.3, "Queue", "Queue for analyst review if capacity allows")
LOW = RiskBand("Low", 0.0, "Monitor", "No immediate action; keep monitoring")
RISK_BANDS = (CRITICAL, HIGH, MEDIUM, LOW)
