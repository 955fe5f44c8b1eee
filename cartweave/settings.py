"""Business parameters for the jobs, with their defaults."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timedelta

# Order statuses that count as a sale.
ACCEPTED_STATUSES = ("complete", "processing")
# Visitor id suffixes assigned to the control group: 25% of all hexadecimal ids.
CONTROL_SUFFIXES = ("7", "8", "9", "f")
# Offset added to stored timestamps to derive the clients' business date.
DAY_OFFSET = timedelta(hours=1)
# Inactivity timeout: a longer gap between two requests ends the session.
SESSION_GAP = timedelta(minutes=30)


@dataclass(frozen=True)
class JobScope:
    """The configs that a job processes. Defaults to all configs.

    ``client_id`` and ``config_id`` filter the configs. ``feed_id`` overrides their catalog feed.
    """

    client_id: int | None = None
    config_id: int | None = None
    feed_id: int | None = None


@dataclass(frozen=True)
class CrossSellSettings:
    """Limits for cross-sell recommendations.

    Products in a bundle of at most ``max_bundle_size`` items get up to ``partners`` recommendations.
    """

    max_bundle_size: int = 3
    partners: int = 5


@dataclass(frozen=True)
class Experiment:
    """An A/B test of showing bundles. Time ranges are start-inclusive and end-exclusive."""

    brand: str
    requests_from: datetime
    requests_until: datetime
    orders_from: datetime
    orders_until: datetime
    statuses: Sequence[str] = ACCEPTED_STATUSES
    control_suffixes: Sequence[str] = CONTROL_SUFFIXES
    day_offset: timedelta = DAY_OFFSET


@dataclass(frozen=True)
class ItemsetLimits:
    """Thresholds for frequent itemset mining.

    ``min_support`` is the minimum purchase count. ``max_items`` caps itemset size for the
    listed config ids.
    """

    min_support: int = 2
    max_items: Mapping[int, int] = field(default_factory=lambda: {17: 2})


@dataclass(frozen=True)
class GenerationSettings:
    """Settings for bundle generation.

    Generated bundles get ``bundle_type`` and rank ``increment`` above competing bundles.
    Bundles of ``ignored_type`` are excluded from that comparison.
    """

    bundle_type: int = 5
    increment: int = 5
    ignored_type: int = 13
