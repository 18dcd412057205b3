"""The daily calendar dimension."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.functions.dates import date_key, padded_name, week_of_year

# Month-days (MMDD) flagged as holidays.
HOLIDAYS = (
    "0101", "0214", "0317", "0401", "0501", "0505", "0701", "0704", "0714", "1031",
    "1101", "1111", "1224", "1225", "1226", "1231",
)

# Festival or event name of a month-day (MMDD); other days have none.
FESTIVALS = {
    "0101": "New Year's Day",
    "0115": "Martin Luther King Jr. Day (US)",
    "0214": "Valentine's Day",
    "0308": "International Women's Day",
    "0317": "St. Patrick's Day",
    "0401": "April Fool's Day",
    "0422": "Earth Day",
    "0501": "May Day / Labour Day",
    "0505": "Cinco de Mayo",
    "0619": "Juneteenth (US)",
    "0701": "Canada Day",
    "0704": "Independence Day (US)",
    "0714": "Bastille Day (France)",
    "1003": "German Unity Day",
    "1031": "Halloween",
    "1101": "All Saints' Day",
    "1111": "Veterans / Armistice Day",
    "1224": "Christmas Eve",
    "1225": "Christmas Day",
    "1226": "Boxing Day",
    "1231": "New Year's Eve",
}

CALENDAR_START = dt.date(2010, 1, 1)
CALENDAR_END = dt.date(2025, 12, 31)


def holiday_tags(calendar: DataFrame, holidays=HOLIDAYS, festivals=FESTIVALS, date_col: str = "full_date") -> DataFrame:
    """Adds ``is_holiday`` (Y/N) and ``festival_event`` (name or null) from fixed
    month-days. Festivals need not be holidays."""
    mmdd = F.date_format(F.col(date_col), "MMdd")
    names: Column = F.create_map(*[F.lit(x) for kv in sorted(festivals.items()) for x in kv])
    return calendar.withColumn(
        "is_holiday", F.when(mmdd.isin(list(holidays)), F.lit("Y")).otherwise(F.lit("N"))
    ).withColumn("festival_event", F.try_element_at(names, mmdd))


def dim_date(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included; no rows when
    ``start`` is after ``end``. Day of week counts Sunday as 1, weekends are
    days 1 and 7, and names are blank-padded to nine characters."""
    days = max(0, (end - start).days + 1)
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    base = spark.range(0, days, numPartitions=max(1, min(8, days // 2000 + 1))).select(d.alias("full_date"))
    fd = F.col("full_date")
    cal = base.select(
        date_key(fd).alias("date_key"),
        fd,
        F.year(fd).alias("year"),
        F.quarter(fd).alias("quarter"),
        F.month(fd).alias("month"),
        padded_name(fd, "MMMM").alias("month_name"),
        F.dayofmonth(fd).alias("day_of_month"),
        F.dayofyear(fd).alias("day_of_year"),
        F.dayofweek(fd).alias("day_of_week"),
        padded_name(fd, "EEEE").alias("day_name"),
        F.when(F.dayofweek(fd).isin(1, 7), F.lit("Y")).otherwise(F.lit("N")).alias("is_weekend"),
        week_of_year(fd).alias("week_of_year"),
        F.last_day(fd).alias("last_day_of_month"),
    )
    tagged = holiday_tags(cal)
    return tagged.select(
        "date_key", "full_date", "year", "quarter", "month", "month_name", "day_of_month", "day_of_year",
        "day_of_week", "day_name", "is_weekend", "is_holiday", "week_of_year", "last_day_of_month",
        "festival_event",
    )
