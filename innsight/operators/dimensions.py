"""Initial dimension loads and the cleansed guest source.

Each builder takes a source snapshot (one row per natural key) and returns the
dimension with dense surrogate keys in ascending natural-key order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innsight.operators.keys import assign_keys

OPEN_FROM = "2000-01-01 00:00:00"
OPEN_UNTIL = "9999-12-31 00:00:00"


def full_name(first: Column, last: Column) -> Column:
    """First name, one space, last name; a null part counts as empty text."""
    return F.concat(F.coalesce(first, F.lit("")), F.lit(" "), F.coalesce(last, F.lit("")))


def dim_guest(guests: DataFrame, start: int = 1) -> DataFrame:
    """Guest dimension (type 1): full name and location copied uncleansed."""
    rows = guests.select(
        "guest_id",
        full_name(F.col("first_name"), F.col("last_name")).alias("guest_full_name"),
        "state", "country", "region",
    )
    return assign_keys(rows, "guest_id", "guest_key", start).select(
        "guest_key", "guest_id", "guest_full_name", "state", "country", "region")


def dim_hotel(hotels: DataFrame, start: int = 1) -> DataFrame:
    """Hotel dimension: address, rating and contacts copied as delivered."""
    rows = hotels.select("hotel_id", "city", "region", "state", "country", "postal_code", "rating", "email", "phone")
    return assign_keys(rows, "hotel_id", "hotel_key", start).select(
        "hotel_key", "hotel_id", "city", "region", "state", "country", "postal_code", "rating", "email", "phone")


def open_version(room_type: Column, bed_count: Column, effective: Column) -> list[Column]:
    return [
        room_type.alias("room_type"),
        bed_count.alias("bed_count"),
        effective.cast("timestamp_ntz").alias("effective_date"),
        F.lit(OPEN_UNTIL).cast("timestamp_ntz").alias("expiry_date"),
        F.lit("Y").alias("current_flag"),
    ]


def dim_room(rooms: DataFrame, start: int = 1) -> DataFrame:
    """Room dimension (type 2): one open version per room, effective since
    2000-01-01 and expiring 9999-12-31."""
    rows = rooms.select("room_id", *open_version(F.col("room_type"), F.col("bed_count"), F.lit(OPEN_FROM)))
    return assign_keys(rows, "room_id", "room_key", start).select(
        "room_key", "room_id", "room_type", "bed_count", "effective_date", "expiry_date", "current_flag")


def dim_facility(services: DataFrame, start: int = 1) -> DataFrame:
    """Facility dimension (type 1): the service's id, name and type."""
    rows = services.select(
        F.col("service_id").alias("facility_id"),
        F.col("service_name").alias("facility_name"),
        F.col("service_type").alias("facility_type"),
    )
    return assign_keys(rows, "facility_id", "facility_key", start).select(
        "facility_key", "facility_id", "facility_name", "facility_type")


def cleanse_guest(guests: DataFrame) -> DataFrame:
    """Guest source for the type 1 merge: state and country upper-cased by the
    Unicode rules (spaces kept), a missing region marked ``N/A``."""
    return guests.select(
        "guest_id", "first_name", "last_name",
        F.upper("state").alias("state"),
        F.upper("country").alias("country"),
        F.coalesce(F.col("region"), F.lit("N/A")).alias("region"),
    )
