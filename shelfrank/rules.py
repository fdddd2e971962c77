"""Business rules for tags, labels and picks. Pass a custom ``Rules`` to override the defaults."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple


class KeywordRule(NamedTuple):
    """A label applied when lowercased text contains any of the substrings or whole words."""

    label: str
    fragments: tuple[str, ...] = ()
    words: tuple[str, ...] = ()


class TrustTier(NamedTuple):
    label: str
    min_rating: float
    min_reviews: int


class PriceSegment(NamedTuple):
    label: str
    below: float
    value_bonus: float


class PickSlot(NamedTuple):
    name: str
    feature: str


# Product features and their matching keywords, in display order.
FEATURES = (
    KeywordRule("wireless", ("wireless", "bluetooth")),
    KeywordRule("microphone", ("microphone",), words=("mic",)),
    KeywordRule("over-ear", ("over-ear", "over ear")),
    KeywordRule("noise cancelling", ("noise cancell", "anc")),
    KeywordRule(
        "battery life", ("battery", "playtime", "hours"), words=("60h", "100h")
    ),
    KeywordRule("school-friendly", ("school", "student", "classroom", "study")),
    KeywordRule(
        "tv/home use", ("transmitter", "optical", "rca", "home"), words=("tv",)
    ),
    KeywordRule("curved display", ("curved",)),
    KeywordRule(
        "high refresh rate", ("144hz", "165hz", "180hz", "200hz", "240hz", "refresh")
    ),
    KeywordRule("fast response", ("1ms", "2ms", "response")),
    KeywordRule("high resolution", ("qhd", "uhd", "4k", "1440p", "1080p", "fhd")),
    KeywordRule("ergonomic", ("ergonomic", "vertical", "wrist", "carpal")),
    KeywordRule("portable", ("portable", "foldable", "lightweight")),
    KeywordRule("comfort", ("comfort", "soft", "padded")),
    KeywordRule("built-in speakers", ("speakers",)),
    KeywordRule("low latency", ("low latency", "no delay")),
)

# Product families; the first match applies.
FAMILIES = (
    KeywordRule("audio", ("headphone", "earbud", "headset", "earphone")),
    KeywordRule("monitor", ("monitor", "display", "screen")),
    KeywordRule("mouse", words=("mouse",)),
    KeywordRule("laptop", ("laptop", "notebook", "ultrabook")),
    KeywordRule("keyboard", ("keyboard",)),
)
DEFAULT_FAMILY = "electronics"

# Buyer trust tiers; the first tier with both thresholds met applies.
TRUST_TIERS = (
    TrustTier("highly trusted", 4.3, 40),
    TrustTier("well established", 4.0, 40),
    TrustTier("well reviewed", 4.0, 20),
    TrustTier("reasonably rated", 3.5, 10),
)
DEFAULT_TRUST_LABEL = "more weakly supported by buyer feedback"

# Price segments in ascending order, each with its bonus for the best-value score.
PRICE_SEGMENTS = (
    PriceSegment("budget", 50, 0.15),
    PriceSegment("mid-range", 150, 0.08),
    PriceSegment("premium", float("inf"), 0.0),
)
UNKNOWN_PRICE = "unknown"
UNKNOWN_PRICE_BONUS = 0.03

# Column weights for the best-overall and best-value scores.
OVERALL_WEIGHTS = (
    ("final_score", 0.50),
    ("rating_norm", 0.20),
    ("review_norm", 0.15),
    ("verified_norm", 0.10),
    ("helpful_norm", 0.05),
)
VALUE_WEIGHTS = (
    ("final_score", 0.65),
    ("value_bonus", 0.20),
    ("rating_norm", 0.10),
    ("review_norm", 0.05),
)

# Specialized pick slots in assignment order, each with its required feature.
PICK_SLOTS = (
    PickSlot("best_for_school", "school-friendly"),
    PickSlot("best_for_home_use", "tv/home use"),
    PickSlot("best_for_comfort", "comfort"),
    PickSlot("best_for_long_sessions", "battery life"),
    PickSlot("best_for_ergonomics", "ergonomic"),
    PickSlot("best_for_performance", "high refresh rate"),
)


@dataclass(frozen=True)
class Rules:
    """Rules for generating a report from ranked results."""

    shortlist_size: int = 10
    title_words: int = 6
    top_attributes: int = 5
    verified_share_above: float = 0.0
    features: tuple[KeywordRule, ...] = FEATURES
    families: tuple[KeywordRule, ...] = FAMILIES
    trust_tiers: tuple[TrustTier, ...] = TRUST_TIERS
    price_segments: tuple[PriceSegment, ...] = PRICE_SEGMENTS
    overall_weights: tuple[tuple[str, float], ...] = OVERALL_WEIGHTS
    value_weights: tuple[tuple[str, float], ...] = VALUE_WEIGHTS
    pick_slots: tuple[PickSlot, ...] = PICK_SLOTS
