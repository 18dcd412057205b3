"""What a generated source takes over from a delivered one.

A profile stays small at any volume: a hundred quantiles for a column, and for
each power of two one band of the keys that have about so many rows.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innsight.sources.schemas import PAYMENT_METHODS, RATING_RANGE, ROOM_TYPES, SERVICE_TYPES

STEPS = [n / 100 for n in range(101)]


@dataclass(frozen=True)
class Band:
    """Keys with similar numbers of rows: their share of all keys and of all rows."""

    keys: float
    rows: float


@dataclass(frozen=True)
class RoomType:
    """A type of room: its number of rooms and the quantiles of their beds and prices."""

    rooms: int
    beds: list[float]
    prices: list[float]


@dataclass(frozen=True)
class Profile:
    hotels: int
    per_hotel: dict[str, float]  # rows of each table for one hotel
    job_titles: list[str]
    departments: list[str]
    services: list[tuple[str, str]]  # name and type
    room_types: dict[str, RoomType]
    payment_methods: dict[str, int]
    quantiles: dict[str, list[float]]  # of each measure below
    over_guests: dict[str, list[Band]]  # how a table's rows spread over guests
    over_hotels: dict[str, list[Band]]
    start: dt.date
    end: dt.date

    def rows(self, table: str) -> int:
        return max(1, round(self.hotels * self.per_hotel[table]))

    @property
    def busiest(self) -> dict[str, float]:
        """The share of a table's rows that its busiest guest has."""
        return {table: bands[0].rows for table, bands in self.over_guests.items()}


def _days(column: str) -> Column:
    return F.unix_date(F.to_date(column))


def measures() -> dict[str, dict[str, Column]]:
    """Per table, what is measured in quantiles; nulls are left out."""
    ahead = F.datediff("usage_date", "booking_date")
    return {
        "hotels": {"rating": F.when(F.col("rating").between(*RATING_RANGE), F.col("rating"))},
        "hotel_services": {"service_price": F.col("service_price")},
        "job_titles": {"min_salary": F.col("min_salary"), "max_salary": F.col("max_salary")},
        "bookings": {"total_price": F.col("total_price"), "payment_day": _days("payment_date")},
        "booking_details": {
            "nights": F.when(F.col("duration_days") > 0, F.col("duration_days")),
            "checkin_day": _days("checkin_date"), "num_of_guest": F.col("num_of_guest")},
        "guest_services": {"quantity": F.col("quantity"), "days_ahead": F.when(ahead >= 0, ahead)},
    }


def _quantiles(values: Column) -> Column:
    return F.percentile_approx(values.cast("double"), STEPS)


def spread(counts: DataFrame, keys: int) -> list[Band]:
    """How rows spread over ``keys`` keys, from the rows ``n`` of each key that has any.

    The busiest key is the first band and has no share of the keys: it stays
    one key at every volume.
    """
    found = (counts.groupBy(F.length(F.bin("n")).alias("digits")).agg(F.count("*").alias("keys"), F.sum("n").alias("rows"), F.max("n").alias("top"))
             .orderBy(F.desc("digits")).collect())
    if not found:
        return [Band(0.0, 0.0), Band(1.0, 1.0)]
    total, top = sum(r["rows"] for r in found), found[0]["top"]
    bands = [Band(0.0, top / total)]
    for r in found:
        first = r is found[0]
        if r["keys"] > first:
            bands.append(Band((r["keys"] - first) / max(1, keys), (r["rows"] - first * top) / total))
    return bands


def rows_per_hotel(rows: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """The rows ``n`` of each hotel, which is known through a room or a service."""
    counted = rows.groupBy(key).agg(F.count("*").alias("n"))
    return counted.join(parents.select(key, "hotel_id"), key).groupBy("hotel_id").agg(F.sum("n").alias("n"))


def source_profile(tables: dict[str, DataFrame], services: int = 10, hotels: int | None = None) -> Profile:
    """Measures a delivered source: volumes, categories, amounts, dates and skew.

    Of the services, the most frequent ones with a declared type are taken;
    every generated hotel sells each of them. Values outside their declared
    list or range are not taken over, so a generated source passes the audits.
    """
    sizes = {t: df.count() for t, df in tables.items()}
    per_hotel = {t: n / max(1, sizes["hotels"]) for t, n in sizes.items()}
    quantiles = {}
    for table, columns in measures().items():
        row = tables[table].agg(*[_quantiles(c).alias(name) for name, c in columns.items()]).first()
        quantiles |= {name: row[name] or [0.0] for name in columns}
    rooms = (tables["rooms"].where(F.col("room_type").isin(*ROOM_TYPES)).groupBy("room_type")
             .agg(F.count("*").alias("rooms"), _quantiles(F.col("bed_count")).alias("beds"), _quantiles(F.col("price")).alias("prices"))
             .orderBy("room_type").collect())
    paid = (tables["bookings"].where(F.col("payment_method").isin(*PAYMENT_METHODS)).groupBy("payment_method")
            .agg(F.count("*").alias("n")).orderBy("payment_method").collect())
    sold = tables["hotel_services"].where(F.col("service_type").isin(*SERVICE_TYPES)).groupBy("service_name").agg(
        F.count("*").alias("n"), F.min("service_type").alias("service_type"))
    start, end = tables["guest_services"].agg(F.to_date(F.min("usage_date")), F.to_date(F.max("usage_date"))).first()
    through = {"booking_details": ("rooms", "room_id"), "guest_services": ("hotel_services", "service_id")}
    return Profile(
        hotels or sizes["hotels"], per_hotel,
        [r[0] for r in tables["job_titles"].orderBy("job_id").select("job_title").collect()],
        [r[0] for r in tables["departments"].groupBy("department_name").count().orderBy(F.desc("count"), "department_name")
         .limit(max(1, round(per_hotel["departments"]))).collect()],
        [(r.service_name, r.service_type) for r in sold.orderBy(F.desc("n"), "service_name").limit(services).collect()],
        {r["room_type"]: RoomType(r["rooms"], r["beds"] or [0.0], r["prices"] or [0.0]) for r in rooms},
        {r["payment_method"]: r["n"] for r in paid}, quantiles,
        {t: spread(tables[t].groupBy("guest_id").agg(F.count("*").alias("n")), sizes["guests"]) for t in ("bookings", "guest_services")},
        {t: spread(rows_per_hotel(tables[t], tables[parents], key), sizes["hotels"]) for t, (parents, key) in through.items()},
        start, end)
