"""Column expressions for order dates and calendar months.

Months are represented as consecutive integers, which group faster than strings and support range
window frames. They are formatted as labels only after aggregation.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    current_date,
    date_format,
    floor,
    lit,
    make_date,
    make_dt_interval,
    regexp_like,
    substring,
    unix_date,
    when,
)


def parse_order_date(text: Column | str) -> Column:
    """Parse `text` strictly as dd.MM.yy in the years 2000 to 2099; return null if invalid.

    Parsing with a date pattern would make the result depend on the session's time parser policy.
    """
    day, month, year = (substring(text, start, 2) for start in (1, 4, 7))
    iso_date = concat_ws("-", concat(lit("20"), year), month, day)
    return when(
        regexp_like(text, lit(r"\A\d\d\.\d\d\.\d\d\z")), iso_date.try_cast("date")
    )


def day_or_today(day: date | None) -> Column:
    """Return `day` as a literal, or the current date if it is None."""
    return current_date() if day is None else lit(day)


def start_of_day(day: Column) -> Column:
    """Return midnight of `day` as `timestamp_ntz`, allowing predicate pushdown on arrival times."""
    return day.cast("timestamp_ntz")


def days_interval(days: int) -> Column:
    """Return an interval of `days` days, each 24 hours long."""
    return make_dt_interval(lit(days))


def month_index(day: Column | str) -> Column:
    """Return the number of months from January of year 0 to the month of a date or timestamp."""
    return F.year(day) * 12 + F.month(day) - 1


def month_start(month: Column) -> Column:
    """Convert a `month_index` to the first day of that month."""
    return make_date(floor(month / 12).cast("int"), month % 12 + 1, lit(1))


def month_label(month: Column) -> Column:
    """Format a `month_index` as yyyy-MM."""
    return date_format(month_start(month), "yyyy-MM")


def period_index(timestamp: Column, days: int) -> Column:
    """Return the index of the epoch-aligned `days`-day period containing a date or timestamp."""
    return floor(unix_date(timestamp.cast("date")) / days)
