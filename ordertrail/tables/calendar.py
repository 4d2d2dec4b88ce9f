"""The date dimension."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    date_add,
    dayofmonth,
    element_at,
    floor,
    get,
    lit,
    make_date,
    month,
    quarter,
    replace,
    weekday,
    weekofyear,
    when,
    year,
)

from ordertrail.functions.text import as_column
from ordertrail.functions.times import day_of

# Portuguese month and weekday names, starting with January and Monday.
MONTH_NAMES = (
    "Janeiro",
    "Fevereiro",
    "Março",
    "Abril",
    "Maio",
    "Junho",
    "Julho",
    "Agosto",
    "Setembro",
    "Outubro",
    "Novembro",
    "Dezembro",
)
DAY_NAMES = ("Segunda", "Terça", "Quarta", "Quinta", "Sexta", "Sábado", "Domingo")


@dataclass(frozen=True)
class Calendar:
    """The inclusive date range covered by the star schema.

    The range is contiguous and keyed by the date in ``yyyymmdd`` format, so fact tables can
    compute their date keys without a join.
    """

    first_day: date = date(2026, 1, 1)
    last_day: date = date(2026, 12, 31)
    month_names: tuple[str, ...] = MONTH_NAMES
    day_names: tuple[str, ...] = DAY_NAMES

    def key(self, time_column: Column | str) -> Column:
        """Return the date key for a timestamp or date, or null if it is out of range."""
        day = day_of(time_column)
        return when(day.between(self.first_day, self.last_day), _to_date_key(day))

    def table(self, spark: SparkSession) -> DataFrame:
        """Build the date dimension with one row per day."""
        num_days = (self.last_day - self.first_day).days + 1
        day = date_add(lit(self.first_day), col("id").cast("int"))
        return spark.range(num_days, numPartitions=1).select(*self.attributes(day))

    def attributes(self, day: Column) -> list[Column]:
        """Return the dimension's column expressions for any date."""
        return [
            _to_date_key(day).alias("date_key"),
            day.alias("calendar_date"),
            year(day).alias("year"),
            quarter(day).alias("quarter"),
            month(day).alias("month"),
            element_at(lit(list(self.month_names)), month(day)).alias("month_name"),
            dayofmonth(day).alias("day"),
            weekofyear(day).alias("iso_week"),
            (weekday(day) + 1).alias("iso_weekday"),
            get(lit(list(self.day_names)), weekday(day)).alias("day_name"),
            (weekday(day) >= 5).alias("is_weekend"),
        ]


def _to_date_key(day: Column) -> Column:
    return replace(day.cast("string"), lit("-")).try_cast("int")


def parse_date_key(date_key: Column | str) -> Column:
    """Convert a ``yyyymmdd`` date key to a date."""
    key = as_column(date_key)
    return make_date(floor(key / 10_000), floor(key / 100) % 100, key % 100)


DEFAULT_CALENDAR = Calendar()
