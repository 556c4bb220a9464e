"""UTC instants from dates, independent of the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_midnight(date_col: Column) -> Column:
    """The UTC instant at which the given date begins."""
    zero = F.lit(0)
    return F.make_timestamp(F.year(date_col), F.month(date_col), F.dayofmonth(date_col),
                            zero, zero, zero, F.lit("UTC"))


def utc_instant(value: dt.datetime) -> Column:
    """A literal UTC instant for a naive datetime read as UTC."""
    return F.make_timestamp(F.lit(value.year), F.lit(value.month), F.lit(value.day),
                            F.lit(value.hour), F.lit(value.minute), F.lit(value.second),
                            F.lit("UTC"))
