"""Date parsing and calendar expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_month(col: Column) -> Column:
    """First day of the month named by a ``yyyyMM`` label; null unless the label is exactly
    six digits forming a valid month."""
    text = col.cast("string")
    return F.when(text.rlike(r"^[0-9]{6}\z"), F.try_to_date(F.concat(text, F.lit("01")), "yyyyMMdd"))


def month_label(col: Column, fmt: str = "yyyy-MM") -> Column:
    """A month date shown as text, ``yyyy-MM`` by default."""
    return F.date_format(col, fmt)


def to_day(col: Column) -> Column:
    """Dates from dates, timestamps or ``yyyy-MM-dd[ HH:mm:ss]`` text; timestamps are cut to days."""
    return F.to_date(col)


def snapshot_date(path: Column) -> Column:
    """Delivery date of a ``.../yyyyMMdd.zip`` file: the eight digits just before ``.zip`` in the
    last path segment; null when they do not form a valid date."""
    stem = F.regexp_extract(path, r"([^/]*)\.zip\z", 1)
    return F.when(stem.rlike(r"^[0-9]{8}\z"), F.try_to_date(stem, "yyyyMMdd"))


def calendar_parts(date: Column) -> dict[str, Column]:
    """Year, month, day of month and English month abbreviation (``Jan`` ... ``Dec``)."""
    return {
        "year": F.year(date),
        "month": F.month(date),
        "day": F.dayofmonth(date),
        "month_abbr": F.date_format(date, "MMM"),
    }


def is_promo_month(date: Column, months: Column) -> Column:
    """1 when the date's month is in a comma-separated list of English abbreviations, else 0.

    ``months`` is text such as ``'Nov,Dec'``; spaces and letter case are ignored."""
    items = F.split(F.lower(F.regexp_replace(F.coalesce(months, F.lit("")), r"\s", "")), ",")
    return F.when(F.array_contains(items, F.lower(F.date_format(date, "MMM"))), F.lit(1)).otherwise(F.lit(0))


def is_promo_month_list(date: Column, months: Column) -> Column:
    """As :func:`is_promo_month`, for a row whose promotion months are an ``array<string>``."""
    return is_promo_month(date, F.array_join(months, ","))
