"""Validation settings that determine which orders a campaign pays for."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import col, lit

from ordertrail.functions.times import timestamp_lit


@dataclass(frozen=True)
class CampaignPolicy:
    """Validation settings. The defaults are those of the Brazilian campaign.

    Attributes:
        market: Code of the country in which the campaign runs.
        currency: Currency that the market's orders must be placed in.
        order_prefix: Prefix of the market's order ids.
        cutoff: Earliest ad touch time eligible for attribution.
        blocked_token: Case-insensitive substring that disqualifies any payload containing it.
        min_offset_min: Minimum accepted clock offset (server minus device), in minutes.
        max_offset_min: Maximum accepted clock offset, in minutes.
        approved_status: CRM status of a paid order.
    """

    market: str = "BR"
    currency: str = "BRL"
    order_prefix: str = "ABR"
    cutoff: datetime = datetime(2025, 5, 8)
    blocked_token: str = "purchasecle"
    min_offset_min: int = 179
    max_offset_min: int = 421
    approved_status: str = "Approved"

    def __getitem__(self, setting: str) -> Column:
        """Return a setting as a literal column."""
        value = getattr(self, setting)
        return timestamp_lit(value) if isinstance(value, datetime) else lit(value)


@dataclass(frozen=True)
class PolicyColumns:
    """A per-row policy that reads each setting from the column of the same name."""

    def __getitem__(self, setting: str) -> Column:
        return col(setting)


PolicyLike = CampaignPolicy | PolicyColumns

DEFAULT_POLICY = CampaignPolicy()
