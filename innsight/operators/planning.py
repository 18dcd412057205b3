"""Figures for planning the coming year: what staff costs and what each hotel will earn."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

YEARS_OF_HISTORY = (1, 3, 8)  # lengths of history that forecasts may rest on


def staff_cost_report(employees: DataFrame, departments: DataFrame, job_titles: DataFrame, hotel_revenue: DataFrame) -> DataFrame:
    """Employees and the range of their yearly pay for each hotel, against its revenue.

    Employees of unknown departments have no hotel and are left out; those of
    unknown jobs count without pay. ``hotel_revenue`` has one row per hotel.
    """
    staffed = employees.groupBy("department_id", "job_id").agg(F.count(F.lit(1)).alias("n")).join(
        departments.select("department_id", "hotel_id"), "department_id").join(
        job_titles.select("job_id", "min_salary", "max_salary"), "job_id", "left")

    def payroll(limit: str):
        return F.coalesce(F.sum(F.col("n") * F.col(f"{limit}_salary")), F.lit(0)).cast("decimal(20,2)").alias(f"payroll_{limit}")

    costs = staffed.groupBy("hotel_id").agg(F.sum("n").alias("employees"), payroll("min"), payroll("max"))
    earned = F.col("total_revenue").cast("double")
    share = [(100 * F.col(f"payroll_{limit}").cast("double") / F.nullif(earned, F.lit(0.0))).alias(f"payroll_{limit}_pct") for limit in ("min", "max")]
    return costs.join(hotel_revenue.select("hotel_id", "total_revenue"), "hotel_id", "left").withColumn(
        "total_revenue", F.coalesce("total_revenue", F.lit(0)).cast("decimal(23,2)")).select(
        "hotel_id", "employees", "payroll_min", "payroll_max", "total_revenue", (earned / F.col("employees")).alias("revenue_per_employee"), *share)


def monthly_revenue(room_fact: DataFrame, facility_fact: DataFrame, dim_hotel: DataFrame) -> DataFrame:
    """Revenue of each hotel and month; months are numbered from year 0."""
    month = (F.floor(F.col("date_key") / 10000) * 12 + F.floor(F.col("date_key") / 100) % 100 - 1).cast("int").alias("month")
    rows = room_fact.select("hotel_key", month, F.col("calculated_booking_amount").alias("amount")).unionByName(
        facility_fact.select("hotel_key", month, F.col("facility_total_amount").alias("amount")))
    return rows.groupBy("hotel_key", "month").agg(F.sum("amount").cast("decimal(23,2)").alias("revenue")).join(
        dim_hotel.select("hotel_key", "hotel_id"), "hotel_key").select("hotel_id", "month", "revenue")


def revenue_forecast(room_fact: DataFrame, facility_fact: DataFrame, dim_hotel: DataFrame, last_month: str) -> DataFrame:
    """Monthly revenue of each hotel for the year after ``last_month`` (kind ``forecast``) and the year up to it (``test``).

    A forecast is the hotel's mean month over one, three or eight years, with or
    without the seasons of all hotels together. Which of these is used is
    decided by the year before the forecast one: each is tried on it and the one
    with the smallest error taken. So no forecast sees a row of its own year
    or later. Hotels without earlier revenue are forecast at 0.
    """
    year, month = map(int, last_month.split("-"))
    end = year * 12 + month  # the month after the last
    monthly = monthly_revenue(room_fact, facility_fact, dim_hotel).where(F.col("month") < end)
    hotels = monthly.groupBy("hotel_id").agg(F.min("month").alias("opened"))
    # each kind's year begins at ``start``; its trial begins a year earlier
    plans = F.array(*[
        F.struct(F.lit(kind).alias("kind"), F.lit(start).alias("start"), F.lit(trial).alias("trial"), F.lit(12 * years).alias("window"))
        for kind, first in (("test", end - 12), ("forecast", end)) for start, trial in ((first, False), (first - 12, True)) for years in YEARS_OF_HISTORY])
    plan = ["kind", "start", "trial", "window"]
    history = monthly.select("*", F.inline(F.filter(
        plans, lambda p: (F.col("month") < p["start"]) & (F.col("month") >= p["start"] - p["window"]))))
    levels = history.groupBy("hotel_id", *plan).agg(F.sum("revenue").cast("double").alias("total")).join(hotels, "hotel_id").withColumn(
        "level", F.col("total") / F.least("window", F.col("start") - F.col("opened")))
    of_season = history.groupBy(*plan, (F.col("month") % 12).alias("season")).agg(F.sum("revenue").cast("double").alias("total"))
    mean = F.avg("total").over(Window.partitionBy(*plan))  # of twelve rows
    seasons = of_season.select(*plan, "season", (F.col("total") / F.nullif(mean, F.lit(0.0))).alias("factor"))
    ahead = levels.select("hotel_id", *plan, "level", F.explode(F.sequence("start", F.col("start") + 11)).alias("month")).withColumn(
        "season", F.col("month") % 12).join(seasons, [*plan, "season"], "left")
    predicted = ahead.select("hotel_id", *plan, "month", F.inline(F.array(
        F.struct(F.lit(False).alias("seasonal"), F.col("level").alias("predicted")),
        F.struct(F.lit(True).alias("seasonal"), (F.col("level") * F.coalesce("factor", F.lit(1.0))).alias("predicted")))))
    missed = F.abs(F.col("predicted") - F.coalesce("revenue", F.lit(0)).cast("double"))
    errors = predicted.where("trial").join(monthly, ["hotel_id", "month"], "left").groupBy("kind", "window", "seasonal").agg(F.sum(missed).alias("error"))
    best = errors.groupBy("kind").agg(F.min(F.struct(F.round("error", 2), "window", "seasonal")).alias("best")).select("kind", "best.window", "best.seasonal")
    chosen = predicted.where("not trial").join(best, ["kind", "window", "seasonal"]).select("hotel_id", "month", "predicted")
    kind = F.when(F.col("month") < end, "test").otherwise("forecast")
    return hotels.select("hotel_id", F.explode(F.sequence(F.lit(end - 12), F.lit(end + 11))).alias("month")).join(
        chosen, ["hotel_id", "month"], "left").join(monthly, ["hotel_id", "month"], "left").select(
        "hotel_id", F.floor(F.col("month") / 12).cast("int").alias("year"), (F.col("month") % 12 + 1).cast("int").alias("month"), kind.alias("kind"),
        F.when(F.col("month") < end, F.coalesce("revenue", F.lit(0))).cast("decimal(23,2)").alias("actual"),
        F.coalesce("predicted", F.lit(0.0)).alias("predicted"))
