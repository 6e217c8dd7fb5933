"""Calendar column expressions shared by the date dimension and the forecast features."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(d: Column) -> Column:
    """Date as the integer ``yyyyMMdd`` (NULL stays NULL)."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def key_to_date(key: Column) -> Column:
    """Integer ``yyyyMMdd`` back to a date."""
    return F.make_date(
        (key / 10000).cast("int"), ((key / 100).cast("int") % 100), (key % 100)
    )


def month_label(d: Column) -> Column:
    """``yyyy-MM`` label of a date's month."""
    return F.date_format(d, "yyyy-MM")


def calendar_columns(d: Column) -> list[Column]:
    """Date-dimension attributes: ISO week number, Monday = 1 .. Sunday = 7, English names."""
    return [
        date_key(d).alias("date_key"),
        d.alias("full_date"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.weekofyear(d).alias("week_of_year"),
        (F.weekday(d) + 1).alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
    ]
