"""Thresholds and labels for the transaction monitoring rules."""

from dataclasses import dataclass

# Risk levels. Unscored accounts are labeled NO ALERT in reports and UNKNOWN in lookups.
HIGH = "HIGH"
MEDIUM = "MEDIUM"
LOW = "LOW"
NO_ALERT = "NO ALERT"
UNKNOWN = "UNKNOWN"
RISKY_LEVELS = (HIGH, MEDIUM)

# Network roles. Accounts with a prominent role warrant review even if no rule was triggered.
CONSOLIDATOR = "CONSOLIDATOR"
DISTRIBUTOR = "DISTRIBUTOR"
HUB = "HUB"
CENTRAL = "CENTRAL"
STANDARD = "STANDARD"
PROMINENT_ROLES = (HUB, CENTRAL, CONSOLIDATOR)


@dataclass(frozen=True)
class Rules:
    """Trigger thresholds and scoring parameters for the transfer rules.

    Points are capped so that no single rule can raise an account to HIGH risk.
    """

    # Structuring: repeated transfers just under the PLN 15,000 reporting threshold.
    band_currency: str = "PLN"
    band_low: int = 10_000
    band_high: int = 14_999
    min_band_count: int = 3
    points_per_band_transfer: int = 5
    structuring_cap: int = 40

    # Jurisdiction: transfers with a high-risk country code.
    listed_countries: tuple[str, ...] = ("IR", "KP", "RU", "BY", "CY")
    exposure_per_point: int = 5_000
    country_cap: int = 40

    # Velocity: too many transfers on one calendar day.
    max_per_day: int = 4
    points_per_daily_transfer: int = 3
    velocity_cap: int = 20

    # Score cap and risk level thresholds.
    max_score: int = 100
    high_from: int = 70
    medium_from: int = 40


@dataclass(frozen=True)
class RoleRules:
    """Thresholds that an account's graph metrics must exceed for each network role."""

    degree_ratio: int = 2
    consolidator_pagerank: float = 0.06
    distributor_pagerank: float = 0.04
    hub_betweenness: float = 0.15
    central_pagerank: float = 0.07


DEFAULT_RULES = Rules()
DEFAULT_ROLE_RULES = RoleRules()
