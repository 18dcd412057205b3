"""Management reports over the star schema.

Facts are always aggregated at their own grain before anything is joined to
them (by day, hotel or facility), so the joins that follow see a few thousand
rows per task instead of the fact. Years come from the date key, which
encodes the calendar day (``YYYYMMDD``); the calendar itself is joined, as a
broadcast of a table whose size is fixed by its date range, only where a
report needs more than the year. Single-year reports filter the fact on its
date key, which reaches the Parquet scan (and the year partitions of a
stored fact).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from innsight.functions.dates import lead_days, year_from_key
from innsight.functions.formats import growth_label, signed
from innsight.operators.keys import number_rows

PEER_CATEGORIES = ("Dining", "Business", "Recreation", "Wellness")
MEASURES = {
    "room": ("fact_booking_room", "calculated_booking_amount"),
    "facility": ("fact_facility_booking", "facility_total_amount"),
}


def in_year(fact: DataFrame, year: int | Column | None) -> DataFrame:
    """Fact rows dated in ``year``, none if it is null; prunes year partitions when present."""
    y = year if isinstance(year, Column) else F.lit(year).cast("int")
    rows = fact.where(F.col("date_key").between(y * 10000 + 101, y * 10000 + 1231))
    if "year" in fact.columns:
        rows = rows.where(F.col("year") == y)
    return rows


def annual_revenue(fact: DataFrame, measure_col: str, alias: str = "revenue") -> DataFrame:
    """Revenue per calendar year of one fact: the exact decimal sum."""
    return fact.groupBy(year_from_key(F.col("date_key")).alias("year")).agg(
        F.sum(measure_col).cast("decimal(22,2)").alias(alias))


def revenue_drill_across(room_fact: DataFrame, facility_fact: DataFrame) -> DataFrame:
    """Yearly room and facility revenue side by side, each fact summed on its
    own first; a year missing from one fact counts 0 there."""
    room = annual_revenue(room_fact, "calculated_booking_amount", "room_revenue")
    fac = annual_revenue(facility_fact, "facility_total_amount", "facility_revenue")
    zero = F.lit(0).cast("decimal(22,2)")
    return room.join(fac, "year", "full").select(
        "year",
        F.coalesce("room_revenue", zero).alias("room_revenue"),
        F.coalesce("facility_revenue", zero).alias("facility_revenue"),
    ).withColumn("grand_total", (F.col("room_revenue") + F.col("facility_revenue")).cast("decimal(23,2)"))


def annual_growth_report(room_fact: DataFrame, facility_fact: DataFrame) -> DataFrame:
    """Report 1: yearly revenue with the previous year's total and growth.

    The previous total is that of the next earlier year in the output (0 for
    the first). The window is global but sees one row per year."""
    yearly = revenue_drill_across(room_fact, facility_fact)
    by_year = Window.orderBy("year")
    prev = F.lag("grand_total", 1, 0).over(by_year).cast("decimal(23,2)")
    return yearly.withColumn("previous_total", prev).withColumn(
        "growth_label", growth_label(F.col("grand_total"), F.col("previous_total"), 2)
    ).orderBy("year")


def prepaid_stays(room_fact: DataFrame, bookings: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Room fact rows paid strictly before the midnight of their day, with
    ``year``, ``quarter`` and fractional ``lead_days``. Facts whose booking is
    unknown drop out."""
    cal = F.broadcast(dim_date.select("date_key", "full_date", "year", "quarter"))
    paid = bookings.select("booking_id", "payment_date")
    rows = room_fact.select("booking_id", "date_key", "calculated_booking_amount").join(paid, "booking_id").join(
        cal, "date_key")
    return rows.where(F.col("payment_date") < F.col("full_date").cast("timestamp_ntz")).withColumn(
        "lead_days", lead_days(F.col("full_date"), F.col("payment_date")))


def quarterly_metrics(room_fact: DataFrame, bookings: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Per year and quarter of pre-paid stays: revenue, booked rooms (rows,
    not distinct bookings) and mean lead time in days."""
    return prepaid_stays(room_fact, bookings, dim_date).groupBy("year", "quarter").agg(
        F.sum("calculated_booking_amount").cast("decimal(22,2)").alias("room_revenue"),
        F.count(F.lit(1)).cast("long").alias("bookings"),
        F.avg("lead_days").alias("avg_lead_days"),
    )


def quarterly_comparison(metrics: DataFrame) -> DataFrame:
    """Quarterly metrics with the same quarter's values of the next earlier
    year present (0 for the first) and the revenue rank within the year."""
    same_quarter = Window.partitionBy("quarter").orderBy("year")
    in_year_w = Window.partitionBy("year").orderBy(F.col("room_revenue").desc())
    return metrics.select(
        "*",
        F.lag("room_revenue", 1, 0).over(same_quarter).alias("prev_revenue"),
        F.lag("bookings", 1, 0).over(same_quarter).alias("prev_bookings"),
        F.lag("avg_lead_days", 1, 0.0).over(same_quarter).alias("prev_lead_days"),
        F.rank().over(in_year_w).alias("revenue_rank"),
    )


def quarterly_report(metrics: DataFrame) -> DataFrame:
    """Report 2: quarterly revenue, volume and lead time against the same
    quarter a year earlier, with the quarter's revenue rank in its year."""
    cmp = quarterly_comparison(metrics)
    return cmp.select(
        "year",
        F.concat(F.lit("Q"), F.col("quarter").cast("string")).alias("quarter"),
        F.concat(F.lit("#"), F.col("revenue_rank").cast("string")).alias("quarter_rank"),
        "room_revenue",
        growth_label(F.col("room_revenue"), F.col("prev_revenue"), 1).alias("rev_growth"),
        "bookings",
        growth_label(F.col("bookings"), F.col("prev_bookings"), 1).alias("vol_growth"),
        "avg_lead_days",
        F.concat(signed(F.col("avg_lead_days") - F.col("prev_lead_days"), 1, thousands=True), F.lit(" Days")).alias(
            "lead_change"),
    ).orderBy("year", "quarter")


def facility_pivot(facility_fact: DataFrame, dim_facility: DataFrame, year: int | Column) -> DataFrame:
    """Facility revenue of one year per hotel in Dining, Business, Recreation
    and Wellness columns (null when none); hotels with only other types still
    get a row."""
    per_facility = in_year(facility_fact, year).groupBy("hotel_key", "facility_key").agg(
        F.sum("facility_total_amount").alias("_amount"))
    typed = per_facility.join(dim_facility.select("facility_key", "facility_type"), "facility_key")
    pivoted = typed.groupBy("hotel_key").pivot("facility_type", list(PEER_CATEGORIES)).agg(F.sum("_amount"))
    return pivoted.select(
        "hotel_key", *[F.col(c).cast("decimal(22,2)").alias(c.lower()) for c in PEER_CATEGORIES])


def ancillary_per_night(room_fact: DataFrame, facility_fact: DataFrame, dim_facility: DataFrame, year: int | Column) -> DataFrame:
    """Four-category facility revenue per room night of each hotel with room
    nights in ``year``; the ratio is exact before it becomes a double."""
    nights = in_year(room_fact, year).groupBy("hotel_key").agg(F.sum("duration_days").cast("long").alias("room_nights"))
    pivot = facility_pivot(facility_fact, dim_facility, year)
    zero = F.lit(0).cast("decimal(22,2)")
    joined = nights.where(F.col("room_nights") > 0).join(pivot, "hotel_key", "left")
    parts = [F.coalesce(F.col(c.lower()), zero) for c in PEER_CATEGORIES]
    revenue = (parts[0] + parts[1] + parts[2] + parts[3]).cast("decimal(22,2)")
    return joined.select(
        "hotel_key", "room_nights", revenue.alias("ancillary_revenue"),
        *[F.coalesce(F.col(c.lower()), zero).alias(c.lower()) for c in PEER_CATEGORIES],
    ).withColumn("_exact_ratio", F.col("ancillary_revenue") / F.col("room_nights").cast("decimal(20,0)")).withColumn(
        "ancillary_per_night", F.col("_exact_ratio").cast("double"))


def latest_year(facility_fact: DataFrame) -> DataFrame:
    """One row: the latest year with a facility fact row (null when empty)."""
    return facility_fact.agg(year_from_key(F.max("date_key")).alias("latest_year"))


def peer_rank_report(room_fact, facility_fact, dim_facility, dim_hotel, year: int | Column) -> DataFrame:
    """Report 3: hotels ranked against peers of equal rating by ancillary
    revenue per room night; null ratings form one group and sort first."""
    perf = ancillary_per_night(room_fact, facility_fact, dim_facility, year).join(
        dim_hotel.select("hotel_key", "hotel_id", "rating", "city", "country"), "hotel_key")
    peers = Window.partitionBy("rating")
    ranked = perf.select(
        "*",
        F.rank().over(peers.orderBy(F.col("_exact_ratio").desc())).alias("_rank"),
        F.count(F.lit(1)).over(peers).alias("_size"),
    )
    label = F.concat(
        F.coalesce(F.col("rating").cast("string"), F.lit("")), F.lit(" Star: "),
        F.col("_rank").cast("string"), F.lit(" of "), F.col("_size").cast("string"))
    return ranked.select(
        "hotel_id", "rating", label.alias("peer_label"), "city", "country", "ancillary_per_night",
        "dining", "business", "recreation", "wellness", "_exact_ratio",
    ).orderBy(F.col("rating").desc_nulls_first(), F.col("_exact_ratio").desc()).drop("_exact_ratio")


def hotel_annual_revenue(room_fact: DataFrame, facility_fact: DataFrame, dim_hotel: DataFrame) -> DataFrame:
    """Per hotel and year: room nights, room revenue, facility revenue (all
    types) and their total; each fact summed on its own first."""
    year = year_from_key(F.col("date_key")).alias("year")
    room = room_fact.groupBy("hotel_key", year).agg(
        F.sum("duration_days").cast("long").alias("room_nights"),
        F.sum("calculated_booking_amount").cast("decimal(22,2)").alias("room_revenue"))
    fac = facility_fact.groupBy("hotel_key", year).agg(
        F.sum("facility_total_amount").cast("decimal(22,2)").alias("facility_revenue"))
    zero = F.lit(0).cast("decimal(22,2)")
    both = room.join(fac, ["hotel_key", "year"], "full").join(dim_hotel.select("hotel_key", "hotel_id"), "hotel_key")
    return both.select(
        "hotel_id", "year",
        F.coalesce("room_nights", F.lit(0).cast("long")).alias("room_nights"),
        F.coalesce("room_revenue", zero).alias("room_revenue"),
        F.coalesce("facility_revenue", zero).alias("facility_revenue"),
    ).withColumn("total_revenue", (F.col("room_revenue") + F.col("facility_revenue")).cast("decimal(23,2)"))


def facility_type_revenue(facility_fact: DataFrame, dim_facility: DataFrame) -> DataFrame:
    """Facility revenue, use count and quantity per year and facility type."""
    year = year_from_key(F.col("date_key")).alias("year")
    per_facility = facility_fact.groupBy("facility_key", year).agg(
        F.sum("facility_total_amount").alias("_rev"), F.count(F.lit(1)).alias("_uses"),
        F.sum("facility_quantity").alias("_qty"))
    typed = per_facility.join(dim_facility.select("facility_key", "facility_type"), "facility_key")
    return typed.groupBy("year", "facility_type").agg(
        F.sum("_rev").cast("decimal(22,2)").alias("revenue"),
        F.sum("_uses").cast("long").alias("uses"),
        F.sum("_qty").cast("long").alias("quantity"))


def approx_guest_reach(room_fact: DataFrame, facility_fact: DataFrame, dim_hotel: DataFrame, log_entries: int = 14) -> DataFrame:
    """Distinct guests per hotel and year across both facts.

    Theta sketches merge map-side. A sketch counts exactly until it has about
    ``2 ** log_entries`` guests and is within 2% or so beyond."""
    year = year_from_key(F.col("date_key")).alias("year")
    acts = room_fact.select("hotel_key", year, "guest_key").unionByName(
        facility_fact.select("hotel_key", year, "guest_key"))
    reach = acts.groupBy("hotel_key", "year").agg(
        F.theta_sketch_estimate(F.theta_sketch_agg("guest_key", log_entries)).cast("double").alias("distinct_guests"))
    return reach.join(dim_hotel.select("hotel_key", "hotel_id"), "hotel_key").select("hotel_id", "year", "distinct_guests")


def approx_lead_time_quantiles(prepaid: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of lead days per year and
    quarter; rank error at most ``1 / accuracy`` of the group, exact for
    small groups. Sketches merge map-side."""
    q = F.percentile_approx("lead_days", [0.5, 0.9], accuracy)
    return prepaid.groupBy("year", "quarter").agg(q.alias("_q")).select(
        "year", "quarter", F.col("_q")[0].alias("lead_p50"), F.col("_q")[1].alias("lead_p90"))


def bar_order(df: DataFrame, value_col: str, tie_col: str, out_col: str = "bar_order") -> DataFrame:
    """Numbers rows from 1 by ``value_col`` ascending, ties by ``tie_col``."""
    return number_rows(df, value_col, out_col, 1, tie_break=(tie_col,)).withColumn(out_col, F.col(out_col).cast("int"))


def occupancy_report(room_fact: DataFrame, dim_hotel: DataFrame, rooms: DataFrame) -> DataFrame:
    """Nights sold and occupied, occupancy, average rate and revenue per
    available room of each hotel and calendar month.

    A booked room sells ``duration_days`` nights from its day on, each counted
    in its own month. A room sold twice for one night is occupied once.
    ``rooms`` are the rooms that the hotels offer.
    """
    first = F.to_date(F.col("date_key").cast("string"), "yyyyMMdd")
    nights = room_fact.where(F.col("duration_days") >= 1).select(
        "hotel_key", F.col("booking_detail_id").alias("room_id"), "room_price_per_night",
        F.explode(F.sequence(first, F.date_add(first, F.col("duration_days") - 1))).alias("night"))
    occupied = nights.groupBy("hotel_key", "room_id", "night").agg(
        F.count(F.lit(1)).alias("sold"), F.sum("room_price_per_night").alias("revenue"))
    monthly = occupied.groupBy("hotel_key", F.trunc("night", "month").alias("month_start")).agg(
        F.sum("sold").alias("nights_sold"), F.count(F.lit(1)).alias("nights_occupied"),
        F.sum("revenue").cast("decimal(22,2)").alias("room_revenue"))
    offered = rooms.groupBy("hotel_id").agg(F.count(F.lit(1)).alias("offered"))
    available = F.coalesce("offered", F.lit(0)) * F.dayofmonth(F.last_day("month_start"))
    revenue, some = F.col("room_revenue").cast("double"), F.nullif(F.col("nights_available"), F.lit(0))
    return monthly.join(dim_hotel.select("hotel_key", "hotel_id"), "hotel_key").join(offered, "hotel_id", "left").withColumn(
        "nights_available", available.cast("long")).select(
        "hotel_id", F.year("month_start").alias("year"), F.month("month_start").alias("month"),
        "nights_sold", "nights_occupied", "nights_available",
        (100.0 * F.col("nights_occupied") / some).alias("occupancy_pct"), "room_revenue",
        (revenue / F.col("nights_sold")).alias("average_rate"), (revenue / some).alias("revenue_per_available"))
