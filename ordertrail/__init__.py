"""Spark pipelines for tracking a mobile campaign's installs, orders and billing."""

from ordertrail.campaign import Campaign
from ordertrail.policy import CampaignPolicy
from ordertrail.sources.warehouse import Warehouse
from ordertrail.tables.calendar import Calendar

__all__ = ["Calendar", "Campaign", "CampaignPolicy", "Warehouse"]
