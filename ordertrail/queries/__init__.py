"""Predefined queries. Each takes a SparkSession and a data directory and returns a DataFrame.

The directory contains the bronze feeds as ``raw_installs.parquet``, ``raw_events.parquet`` and
``raw_billing.parquet``. Queries expressible in plain SQL have an equivalent in ``sql/NAME.sql``.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ordertrail.queries import models, quality, reports, tables

Query = Callable[[SparkSession, str], DataFrame]
