"""The three input feeds and their declared schemas.

Column order matters: rows that tie on a key are compared column by column in this order.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from ordertrail.errors import SchemaError

TEXT = StringType()
TIME = TimestampNTZType()
MONEY = DecimalType(18, 2)
FLAG = BooleanType()


@dataclass(frozen=True, eq=False)
class Feed:
    """An input feed's name, event-time column and column types."""

    name: str
    time_column: str
    types: dict[str, DataType]

    @property
    def table(self) -> str:
        """The name of the feed's bronze table."""
        return f"raw_{self.name}"

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def bronze_schema(self) -> StructType:
        """The feed's columns followed by the ``loaded_at`` ingestion timestamp."""
        types = self.types | {"loaded_at": TIME}
        return StructType(
            [StructField(name, data_type) for name, data_type in types.items()]
        )

    def checked(self, df: DataFrame) -> DataFrame:
        """Validate that ``df`` has every bronze column with its declared type, and return it."""
        actual_types = {field.name: field.dataType for field in df.schema}
        mismatched_fields = [
            field.simpleString()
            for field in self.bronze_schema
            if actual_types.get(field.name) != field.dataType
        ]
        if mismatched_fields:
            raise SchemaError(
                f"{self.table} lacks the columns {', '.join(mismatched_fields)}"
            )
        return df


INSTALLS = Feed(
    "installs",
    "install_time",
    {
        "user_id": TEXT,
        "customer_user_id": TEXT,
        "attributed_touch_time": TIME,
        "install_time": TIME,
        "event_time": TIME,
        "platform": TEXT,
        "country_code": TEXT,
        "state": TEXT,
        "city": TEXT,
        "site_id": TEXT,
        "device_category": TEXT,
        "device_model": TEXT,
        "os_version": TEXT,
        "region": TEXT,
        "operator": TEXT,
        "carrier": TEXT,
        "language": TEXT,
    },
)

EVENTS = Feed(
    "events",
    "event_time",
    {
        "attributed_touch_time": TIME,
        "install_time": TIME,
        "event_time": TIME,
        "event_name": TEXT,
        "event_value": TEXT,
        "event_revenue": MONEY,
        "event_revenue_currency": TEXT,
        "event_revenue_eur": MONEY,
        "site_id": TEXT,
        "country_code": TEXT,
        "state": TEXT,
        "city": TEXT,
        "language": TEXT,
        "region": TEXT,
        "user_id": TEXT,
        "customer_user_id": TEXT,
        "device_category": TEXT,
        "platform": TEXT,
        "is_primary_attribution": FLAG,
        "device_model": TEXT,
    },
)

BILLING = Feed(
    "billing",
    "order_date",
    {
        "order_id": TEXT,
        "status": TEXT,
        "month": TIME,
        "order_date": TIME,
        "ctry_delivery": TEXT,
        "demand_value_lcy": MONEY,
        "demand_value_eur": MONEY,
        "event_revenue": MONEY,
        "event_revenue_currency": TEXT,
        "event_revenue_eur": MONEY,
        "user_id": TEXT,
    },
)

FEEDS = (INSTALLS, EVENTS, BILLING)
