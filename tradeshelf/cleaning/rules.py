"""Business rules for cleaning. Pass a custom :class:`CleaningRules` to override the defaults."""

import math
from collections.abc import Mapping
from dataclasses import dataclass, field

from tradeshelf.functions.numbers import Bands

# Display labels for the known category slugs.
CATEGORY_LABELS = {
    "industrial-machinery": "Industrial Machinery",
    "electronics-components": "Electronics Components",
    "textile-fabric": "Textile & Fabric",
    "agriculture-equipment": "Agriculture Equipment",
    "construction-materials": "Construction Materials",
}

# States in each sales region.
REGION_STATES = {
    "West": ("Maharashtra", "Gujarat", "Rajasthan", "Goa"),
    "North": ("Delhi", "Haryana", "Punjab", "Uttar Pradesh", "Uttarakhand"),
    "South": ("Tamil Nadu", "Telangana", "Andhra Pradesh", "Kerala", "Karnataka"),
    "East": ("West Bengal", "Odisha", "Bihar", "Jharkhand", "Assam"),
    "Central": ("Madhya Pradesh", "Chhattisgarh"),
}

# Bins for price in rupees (K = thousand, L = lakh), enquiry response rate in percent and years in business.
PRICE_BUCKETS = Bands(
    (0, 1e3, 1e4, 1e5, 1e6, math.inf), ("<1K", "1K–10K", "10K–1L", "1L–10L", ">10L")
)
RESPONSE_TIERS = Bands((0, 60, 80, 95, 101), ("Low", "Medium", "High", "Excellent"))
MATURITY_BANDS = Bands(
    (0, 3, 7, 15, math.inf),
    ("Startup", "Growing", "Established", "Veteran"),
    include_upper=True,
)


@dataclass(frozen=True)
class CleaningRules:
    """Thresholds, lookup mappings and bins used for cleaning. Ranges are inclusive at both ends."""

    price_range: tuple[float, float] = (1.0, 50_000_000.0)
    rating_range: tuple[float, float] = (1.0, 5.0)
    default_currency: str = "INR"
    default_region: str = "Other"
    category_labels: Mapping[str, str] = field(default_factory=CATEGORY_LABELS.copy)
    region_states: Mapping[str, tuple[str, ...]] = field(
        default_factory=REGION_STATES.copy
    )
    price_buckets: Bands = PRICE_BUCKETS
    response_tiers: Bands = RESPONSE_TIERS
    maturity_bands: Bands = MATURITY_BANDS
    scored_fields: tuple[str, ...] = (
        "price",
        "supplier",
        "city",
        "rating",
        "response_rate_pct",
    )


DEFAULT_RULES = CleaningRules()
