"""The user dimension.

Each install and event is an observation of its user, stored as a sort-key struct that orders the
preferred observation first. Taking the minimum per feed needs a single shuffle with map-side
aggregation, and gives the same result however the observations are batched.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnotnull, struct, when

from ordertrail.feeds import EVENTS, INSTALLS
from ordertrail.functions.ordering import sort_key_struct
from ordertrail.functions.text import trim_lower, trim_upper
from ordertrail.operators.joins import broadcast_if_small, lookup_join
from ordertrail.operators.shape import union_by_name
from ordertrail.sources.scratch import stage

_ATTRIBUTES = ["customer_user_id", "platform", "region", "country_code"]
_INSTALL_ATTRIBUTES = [*_ATTRIBUTES, "os_version", "operator", "carrier"]

# Broadcast up to this many user IDs to avoid shuffling the events of all other users.
_MAX_BROADCAST_USERS = 500_000

# Silver drops the raw codes, but event_id preserves the raw order among events sharing a payload.
_SILVER_EVENT_ORDER = [
    *EVENTS.columns[: EVENTS.columns.index("event_value") + 1],
    "event_id",
]


def build_user_observations(installs: DataFrame, events: DataFrame) -> DataFrame:
    """Return one observation per install or event, from bronze or silver input.

    The latest observation is preferred. Null timestamps sort last for installs and first for
    events.
    """
    return union_by_name([_install_observations(installs), _event_observations(events)])


def _null_if_unknown_user(observation: Column) -> Column:
    return when(isnotnull("user_id"), observation)


def _install_observations(installs: DataFrame) -> DataFrame:
    # Silver has one install per user and timestamp, so no tie-breaker is needed.
    is_silver = "install_date" in installs.columns
    sort_columns = _INSTALL_ATTRIBUTES if is_silver else INSTALLS.columns
    install = sort_key_struct(sort_columns, newest_first="install_time")
    return installs.select("user_id", _null_if_unknown_user(install).alias("install"))


def _event_observations(events: DataFrame) -> DataFrame:
    is_silver = "event_id" in events.columns
    sort_columns = [*_SILVER_EVENT_ORDER, *_ATTRIBUTES] if is_silver else EVENTS.columns
    event = sort_key_struct(sort_columns, newest_first="event_time", undated_first=True)
    return events.select("user_id", _null_if_unknown_user(event).alias("event"))


def select_preferred_observations(observations: DataFrame) -> DataFrame:
    """Return the preferred install and event for each user."""
    return observations.groupBy("user_id").agg(
        F.min("install").alias("install"), F.min("event").alias("event")
    )


def resolve_user_attributes(preferred: DataFrame) -> DataFrame:
    """Build dimension rows, preferring the event for ``customer_user_id``, else the install."""
    return preferred.select(
        "user_id",
        coalesce("event.customer_user_id", "install.customer_user_id").alias(
            "customer_user_id"
        ),
        trim_lower(coalesce("install.platform", "event.platform")).alias("platform"),
        "install.os_version",
        trim_upper("install.operator").alias("operator"),
        trim_upper("install.carrier").alias("carrier"),
        coalesce("install.region", "event.region").alias("region"),
        trim_upper(coalesce("install.country_code", "event.country_code")).alias(
            "country_code"
        ),
        isnotnull("install").alias("installed_in_period"),
    )


def dim_user(installs: DataFrame, events: DataFrame) -> DataFrame:
    """Return one row per user in either feed; a null ``user_id`` gets a row without attributes.

    Full events, including payloads, are compared only for users whose latest events conflict.
    """
    # min(``low``) and max(``high``) hold the min and max attributes at the latest timestamp.
    low = sort_key_struct(["shown"], newest_first="event_time", undated_first=True)
    high = sort_key_struct(["event_time", "shown"])
    event_sort_keys = events.withColumn("shown", struct(*_ATTRIBUTES)).select(
        "user_id",
        _null_if_unknown_user(low).alias("low"),
        _null_if_unknown_user(high).alias("high"),
    )
    install = F.min("install")
    event = F.min("low")["shown"]
    install_attributes = struct(
        *(install[name].alias(name) for name in _INSTALL_ATTRIBUTES)
    )
    staged_users = stage(
        union_by_name([_install_observations(installs), event_sort_keys])
        .groupBy("user_id")
        .agg(
            when(install.isNotNull(), install_attributes).alias("install"),
            event.alias("event"),
            event.eqNullSafe(F.max("high")["shown"]).alias("is_settled"),
        ),
        "users",
    )
    unresolved = staged_users.filter("NOT is_settled").select("user_id", "install")
    unresolved_ids = broadcast_if_small(
        unresolved.select("user_id"), _MAX_BROADCAST_USERS
    )
    candidates = _event_observations(
        lookup_join(events, unresolved_ids, ["user_id"], "inner")
    )
    resolved = select_preferred_observations(union_by_name([unresolved, candidates]))
    return resolve_user_attributes(
        union_by_name([staged_users.filter("is_settled"), resolved])
    )


def user_platforms(raw_installs: DataFrame, raw_events: DataFrame) -> DataFrame:
    """Return ``user_id`` and ``platform`` as in ``dim_user``, excluding the null user.

    This is much cheaper than ``dim_user``: payloads are fetched as a tie-breaker only for users
    whose installs supply no platform and whose latest events conflict.
    """
    install_sort_columns = INSTALLS.columns[: INSTALLS.columns.index("platform") + 1]
    installs = raw_installs.select(
        "user_id",
        sort_key_struct(install_sort_columns, newest_first="install_time").alias(
            "install"
        ),
    )
    # min(``low``) and max(``high``) hold the min and max platform at the latest timestamp.
    events = raw_events.withColumn("platform", trim_lower("platform")).select(
        "user_id",
        sort_key_struct(
            ["platform"], newest_first="event_time", undated_first=True
        ).alias("low"),
        sort_key_struct(["event_time", "platform"]).alias("high"),
    )
    platform_bounds = (
        union_by_name([installs, events])
        .dropna(subset="user_id")
        .groupBy("user_id")
        .agg(
            trim_lower(F.min("install")["platform"]).alias("installed"),
            F.min("low")["platform"].alias("low"),
            F.max("high")["platform"].alias("high"),
        )
    )
    staged_users = stage(
        platform_bounds.selectExpr(
            "user_id",
            "coalesce(installed, low) AS platform",
            "installed IS NOT NULL OR low <=> high AS is_settled",
        ),
        "platforms",
    )
    unresolved_ids = broadcast_if_small(
        staged_users.filter("NOT is_settled").select("user_id")
    )
    candidates = lookup_join(raw_events, unresolved_ids, ["user_id"], "inner")
    resolved = resolve_user_attributes(
        select_preferred_observations(
            build_user_observations(raw_installs.limit(0), candidates)
        )
    )
    return union_by_name([staged_users.filter("is_settled"), resolved]).select(
        "user_id", "platform"
    )
