"""Order-date parsing with explicit layouts, independent of other rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted layouts: a year-month-day date, optionally with a time of day after a space or 'T'.
DATE_LAYOUTS = ("yyyy-M-d", "yyyy-M-d H:m:s", "yyyy-M-d'T'H:m:s")

# Shape check applied before parsing, so that only these layouts can match.
DATE_SHAPE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([ T][0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2})?$"


def parse_order_date(trimmed: Column) -> Column:
    """Calendar date of a trimmed text in one of ``DATE_LAYOUTS``, else null.

    Impossible days and times (2025-02-30, 25:00:00) give null, as does any
    trailing text; the time of day is dropped.
    """
    parsed = F.coalesce(*[F.try_to_date(trimmed, layout) for layout in DATE_LAYOUTS])
    return F.when(trimmed.rlike(DATE_SHAPE), parsed)


def month_key(date: Column) -> Column:
    """'YYYY-MM' of a date."""
    return F.date_format(date, "yyyy-MM")
