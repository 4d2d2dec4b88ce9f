"""Structured Streaming jobs that incrementally update tables as feed files arrive."""

from ordertrail.streaming.events import (
    EventRouter,
    FirstSends,
    HourlyRuleMonitor,
    UserSessions,
)
from ordertrail.streaming.job import StreamJob, read_feed
from ordertrail.streaming.landing import ExportLanding
from ordertrail.streaming.matching import OrderBillingMatch
from ordertrail.streaming.upkeep import BillingUpkeep, ConversionUpkeep
from ordertrail.streaming.users import InstallConversion, UserDimension

__all__ = [
    "BillingUpkeep",
    "ConversionUpkeep",
    "EventRouter",
    "ExportLanding",
    "FirstSends",
    "HourlyRuleMonitor",
    "InstallConversion",
    "OrderBillingMatch",
    "StreamJob",
    "UserDimension",
    "UserSessions",
    "read_feed",
]
