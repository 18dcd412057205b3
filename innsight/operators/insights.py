"""Data behind the management charts, prepared from the report frames.

Every function takes report output (a handful of rows per year, quarter or
hotel) and returns the series a chart draws; nothing here touches a fact.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from innsight.functions.dates import year_from_key
from innsight.functions.formats import percent_change, round_half_away, signed
from innsight.operators.reports import PEER_CATEGORIES, bar_order


def growth_direction(annual: DataFrame) -> DataFrame:
    """Year-over-year change of total revenue split into growth (>= 0) and
    decline (< 0), with revenue in millions, for the annual chart."""
    prev = F.lag("grand_total", 1).over(Window.orderBy("year"))
    pct = F.when(prev.isNotNull() & (prev != 0),
                 F.lit(100.0) * (F.col("grand_total").cast("double") / prev.cast("double") - 1))
    return annual.select(
        "year",
        (F.col("grand_total").cast("double") / F.lit(1_000_000.0)).alias("grand_total_millions"),
        pct.alias("pct_change"),
    ).withColumn(
        "direction",
        F.when(F.col("pct_change") >= 0, F.lit("growth")).when(F.col("pct_change") < 0, F.lit("decline")),
    ).orderBy("year")


def quarter_end(year: Column, quarter: Column) -> Column:
    """Last day of a quarter (31 March, 30 June, 30 September, 31 December)."""
    return F.last_day(F.make_date(year, quarter * 3, F.lit(1)))


def complete_quarters(report: DataFrame, cutoff: dt.date | Column) -> DataFrame:
    """Quarterly report rows whose quarter ended on or before ``cutoff``."""
    cut = cutoff if isinstance(cutoff, Column) else F.lit(cutoff)
    q = F.substring(F.col("quarter"), 2, 1).cast("int")
    return report.where(quarter_end(F.col("year"), q) <= cut)


def latest_fact_day(*facts: DataFrame) -> DataFrame:
    """One row, ``cutoff``: the latest calendar day of any fact row."""
    keys = [f.agg(F.max("date_key").alias("k")) for f in facts]
    top = keys[0]
    for k in keys[1:]:
        top = top.unionByName(k)
    return top.agg(F.to_date(F.max("k").cast("string"), "yyyyMMdd").alias("cutoff"))


def growth_matrix(comparison: DataFrame, cutoff: dt.date | Column) -> DataFrame:
    """Year by quarter grid of same-quarter revenue growth with signed labels
    (``+12.3%``, ``-4.0%``); ``N/A`` for a first year or an absent quarter.
    ``comparison`` is the numeric form of the quarterly report."""
    cut = cutoff if isinstance(cutoff, Column) else F.lit(cutoff)
    done = comparison.where(quarter_end(F.col("year"), F.col("quarter")) <= cut)
    change = percent_change(F.col("room_revenue"), F.col("prev_revenue"))
    cells = done.select(
        "year", F.concat(F.lit("q"), F.col("quarter").cast("string")).alias("q"),
        F.when(change.isNull(), F.lit("N/A")).otherwise(F.concat(signed(change, 1), F.lit("%"))).alias("cell"))
    grid = cells.groupBy("year").pivot("q", ["q1", "q2", "q3", "q4"]).agg(F.first("cell"))
    return grid.select("year", *[F.coalesce(F.col(c), F.lit("N/A")).alias(c) for c in ("q1", "q2", "q3", "q4")])


def ytd_growth(room_fact: DataFrame, facility_fact: DataFrame, dim_date: DataFrame, cutoff: dt.date | Column) -> DataFrame:
    """Each year's total revenue from 1 January to the cutoff's month and day,
    against the same span of the year before; same measure on both sides."""
    cut = cutoff if isinstance(cutoff, Column) else F.lit(cutoff)
    cut_mmdd = F.month(cut) * 100 + F.dayofmonth(cut)
    revenue = room_fact.select("date_key", F.col("calculated_booking_amount").alias("amount")).unionByName(
        facility_fact.select("date_key", F.col("facility_total_amount").alias("amount")))
    in_span = (F.col("date_key") % 10000) <= cut_mmdd
    per_year = revenue.groupBy(year_from_key(F.col("date_key")).alias("year")).agg(
        F.sum(F.when(in_span, F.col("amount")).otherwise(0)).cast("decimal(23,2)").alias("ytd_revenue"))
    prev = per_year.select((F.col("year") + 1).alias("year"), F.col("ytd_revenue").alias("prev_ytd_revenue"))
    ratio = F.col("ytd_revenue").cast("double") / F.nullif(F.col("prev_ytd_revenue").cast("double"), F.lit(0.0))
    return per_year.join(prev, "year", "left").withColumn("ytd_growth_pct", 100 * (ratio - 1)).orderBy("year")


def spend_mix(peer: DataFrame) -> DataFrame:
    """Each hotel's ancillary spend split into category shares, the running
    offset of the shares before each category and a ``City (rank)`` label,
    with hotels numbered by spend per night for the stacked bars."""
    order = {c: i for i, c in enumerate(PEER_CATEGORIES)}
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("category"), F.lit(order[c]).alias("_pos"), F.col(c.lower()).alias("revenue"))
        for c in PEER_CATEGORIES
    ]))
    total = sum((F.coalesce(F.col(c.lower()), F.lit(0)) for c in PEER_CATEGORIES), F.lit(0))
    numbered = bar_order(peer.select("*", total.alias("_total")), "ancillary_per_night", "hotel_id")
    rows = numbered.select(
        "hotel_id", "bar_order", "_total",
        F.concat(F.col("city"), F.lit(" ("), F.col("peer_label"), F.lit(")")).alias("label"),
        stacked.alias("_c"),
    ).select("hotel_id", "bar_order", "_total", "label", "_c.*")
    share = F.when(F.col("_total") != 0, F.lit(100.0) * F.col("revenue").cast("double") / F.col("_total").cast("double"))
    before = Window.partitionBy("hotel_id").orderBy("_pos").rowsBetween(Window.unboundedPreceding, -1)
    with_share = rows.withColumn("share_pct", share)
    offset = F.when(F.col("_total") != 0, F.coalesce(F.sum("share_pct").over(before), F.lit(0.0)))
    return with_share.select(
        "hotel_id", "category", "revenue", "share_pct", offset.alias("offset_pct"), "label", "bar_order",
    )
