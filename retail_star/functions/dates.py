"""Calendar expressions shared by the date dimension and the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(d: Column) -> Column:
    """Eight-digit yyyyMMdd key of a date (null for a null date)."""
    return F.date_format(d, "yyyyMMdd")


def calendar_columns(d: Column) -> dict:
    """The nine calendar attributes of a date, in the calendar table's column order."""
    dom = F.dayofmonth(d)
    return {
        "date_key": date_key(d),
        "full_date": F.date_format(d, "yyyy-MM-dd"),
        "day_name": F.date_format(d, "EEEE"),
        "day_of_month": dom.cast("int"),
        "week_of_month": (F.floor((dom - 1) / 7) + 1).cast("int"),
        "month_name": F.date_format(d, "MMMM"),
        "month_num": F.month(d).cast("int"),
        "quarter": F.concat(F.lit("Q"), F.quarter(d).cast("string")),
        "year": F.year(d).cast("int"),
    }


def year_month(d: Column) -> Column:
    return F.date_format(d, "yyyy-MM")

