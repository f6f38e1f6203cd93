"""Business rules and constants in one place.

Every threshold that a job may need to change is a field of :class:`Rules`; operators take a ``Rules`` (or a single
parameter) with these values as defaults.
"""

from __future__ import annotations

from dataclasses import dataclass, field

MEMBER = "Season Ticket Member"
NON_MEMBER = "Non-Member"
SEASON_TICKET = "Season Ticket"
SINGLE_GAME = "Single Game"
GROUP = "Group"

# Fan segments, in the order the rules are tried.
SEGMENT_MEMBER = "Season Ticket Member"
SEGMENT_PROSPECT = "Prospect"
SEGMENT_AT_RISK = "At-Risk Fan"
SEGMENT_HIGH_VALUE = "High-Value Fan"
SEGMENT_REPEAT = "Repeat Attendee"
SEGMENT_FIRST_TIME = "First-Time Buyer"
SEGMENT_LAPSED_ONE_TIME = "Lapsed One-Time Buyer"

# Days counted as weekend for day_type (Friday included).
WEEKEND_DAYS = ("Friday", "Saturday", "Sunday")

# Weekday names, Monday first, as used for sort columns and matrices.
WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")

# Lower-cased purchase channel spellings and their standard label.
CHANNEL_LABELS = {"mobile app": "Mobile App", "web": "Website", "website": "Website"}

# Opponent tier price factors; unknown tiers price at 1.00.
TIER_PRICE_FACTORS = {"Marquee": 1.45, "Standard": 1.00, "Value": 0.80}

# Owned marketing channels; every other channel counts as paid media.
OWNED_CHANNELS = ("Email", "SMS", "Push")

# Age group labels and the upper bound of each closed band; the last band is open.
AGE_BANDS = (("18-24", 24), ("25-34", 34), ("35-44", 44), ("45-54", 54), ("55-64", 64), ("65+", None))


@dataclass(frozen=True)
class Rules:
    """Tunable constants of the scoring, segmentation, campaign and sizing rules."""

    lapsed_days: int = 60
    engagement_weights: tuple[float, float] = (0.6, 0.4)
    score_bands: int = 5
    high_value_quantile: float = 0.8
    high_value_min_games: int = 4
    plan_min_games: int = 5
    audience_lapse_days: int = 45
    frequent_buyer_transactions: int = 3
    attribution_window_days: int = 30
    sample_cap: int = 1000
    sponsor_value_per_engagement: float = 0.35
    weekend_price_factor: float = 1.08
    weekday_price_factor: float = 0.96
    group_price_factor: float = 0.85
    member_price_factor: float = 0.80
    soft_game_margin_pts: float = 5.0
    soft_fill_rate: float = 0.25
    soft_discount: float = 0.20
    winback_rate: float = 0.15
    upsell_take_up: float = 0.10
    upsell_extra_games: int = 3
    low_usage_threshold: float = 0.75
    outlier_divisor: float = 5.0
    weak_sponsor_count: int = 2
    lowest_game_count: int = 5
    campaign_revenue_tolerance: float = 0.01
    tier_factors: dict = field(default_factory=lambda: dict(TIER_PRICE_FACTORS))


DEFAULT_RULES = Rules()
