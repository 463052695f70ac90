"""Calendar range, day spine and calendar attributes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def date_bounds(df: DataFrame, cols: Sequence[str], pad_months: int = 12) -> DataFrame:
    """One row: the least date over ``cols`` and the date of the greatest plus ``pad_months``
    (a 29 February lands on 28 February). Both NULL when there is no date."""
    dates = [F.to_date(F.col(c)) for c in cols]
    least = F.least(*dates) if len(dates) > 1 else dates[0]
    greatest = F.greatest(*dates) if len(dates) > 1 else dates[0]
    return df.agg(F.min(least).alias("start_date"), F.add_months(F.max(greatest), pad_months).alias("end_date"))


def date_spine(bounds: DataFrame, name: str = "date_day") -> DataFrame:
    """One row per day from start_date to end_date, end excluded; NULL bounds give no rows.

    The spine's size is the calendar span, not the data volume."""
    days = F.sequence(F.col("start_date"), F.date_sub(F.col("end_date"), 1), F.expr("interval 1 day"))
    return bounds.where(F.col("start_date") < F.col("end_date")).select(F.explode(days).alias(name))


def calendar_attributes(day: str = "date_day") -> list:
    """Weekday (1 = Sunday) and its full name, day of month, month number and full name,
    quarter, year, day of year and ISO week."""
    d = F.col(day)
    return [
        F.dayofweek(d).alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_of_week_name"),
        F.dayofmonth(d).alias("day_of_month"),
        F.month(d).alias("month_of_year"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.quarter(d).alias("quarter_of_year"),
        F.year(d).alias("year_number"),
        F.dayofyear(d).alias("day_of_year"),
        F.weekofyear(d).alias("week_of_year"),
    ]


def period_flags(day: str = "date_day") -> list:
    """Weekend, and first / last day of the month, quarter and year."""
    d = F.col(day)
    month_start = F.dayofmonth(d) == 1
    month_end = d == F.last_day(d)
    quarter_months_start = F.month(d).isin(1, 4, 7, 10)
    quarter_months_end = F.month(d).isin(3, 6, 9, 12)
    return [
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
        month_start.alias("is_month_start"),
        month_end.alias("is_month_end"),
        (month_start & quarter_months_start).alias("is_quarter_start"),
        (month_end & quarter_months_end).alias("is_quarter_end"),
        ((F.month(d) == 1) & month_start).alias("is_year_start"),
        ((F.month(d) == 12) & (F.dayofmonth(d) == 31)).alias("is_year_end"),
    ]
