"""Calendar expressions over wall-clock timestamps, independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    extract,
    lit,
    month,
    raise_error,
    weekday,
    when,
    year,
)

from riskloom.functions.columns import column, get_type_category

SATURDAY = 5

CALENDAR_COLUMNS = (
    "transaction_hour",
    "transaction_day",
    "transaction_month",
    "transaction_year",
    "is_weekend",
    "time_period",
)


def parse_timestamp_ntz(
    df: DataFrame, col_name: str, *, lenient: bool = False
) -> Column:
    """Cast a string, date or timestamp column to `timestamp_ntz`, ignoring offsets such as +03:00.

    An unparseable string fails the job, or becomes null if `lenient` is set.
    """
    time = column(col_name)
    parsed = time.try_cast("timestamp_ntz")
    if lenient or get_type_category(df.schema[col_name].dataType) == "time":
        return parsed
    error_message = concat(lit(f"Unreadable time in {col_name}: "), time)
    return coalesce(parsed, when(time.isNotNull(), raise_error(error_message)))


def timestamp_ntz_literal(value: datetime | None) -> Column:
    """Build a `timestamp_ntz` literal. `F.lit` would interpret it in the system time zone."""
    return lit(value and value.isoformat()).cast("timestamp_ntz")


def elapsed_days(start: Column, end: Column) -> Column:
    """Count full 24-hour periods from `start` to `end`. `datediff` would count date boundaries."""
    return extract(lit("DAY"), end - start).cast("bigint")


def is_weekend(time: Column) -> Column:
    """Return 1 for Saturday and Sunday, and 0 for other days and null timestamps."""
    return when(weekday(time) >= SATURDAY, 1).otherwise(0)


def time_period(time: Column) -> Column:
    """Bucket the hour into 'night' (0-6), 'morning' (7-12), 'afternoon' (13-18) or 'evening'."""
    hour = F.hour(time)
    return (
        when(hour <= 6, "night")
        .when(hour <= 12, "morning")
        .when(hour <= 18, "afternoon")
        .when(hour <= 23, "evening")
    )


def calendar_features(time: Column) -> dict[str, Column]:
    """Return the six calendar features by name. `transaction_day` is the weekday (Monday = 0)."""
    feature_funcs = (F.hour, weekday, month, year, is_weekend, time_period)
    return {
        name: func(time)
        for name, func in zip(CALENDAR_COLUMNS, feature_funcs, strict=True)
    }
