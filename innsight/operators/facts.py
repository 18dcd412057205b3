"""Fact loads: room bookings and facility (service) uses.

Dimension lookups are first resolved at their own grain (booking, room,
service), which is far smaller than the fact, so the fact itself takes two
shuffled joins and one broadcast of the calendar (its size is bounded by its
date range, not by the data). The optimizer may broadcast other lookups at
run time when their measured size allows it. Rows that cannot load are kept
with the names of the matches they miss instead of disappearing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innsight.session import shared_folder

ROOM_FACT_COLUMNS = (
    "guest_key", "hotel_key", "room_key", "date_key", "booking_id", "booking_detail_id",
    "duration_days", "room_price_per_night", "calculated_booking_amount",
)
FACILITY_FACT_COLUMNS = (
    "guest_key", "facility_key", "hotel_key", "date_key", "facility_booking_id",
    "facility_quantity", "facility_unit_price", "facility_total_amount",
)
REASON = "reason"
BROADCAST_ROWS = 1_000_000


def calendar_days(dim_date: DataFrame) -> DataFrame:
    """Day-to-key lookup of the calendar, broadcast: its size is fixed by its
    date range."""
    return F.broadcast(dim_date.select(F.col("full_date").alias("_day"), "date_key"))


def _missing(checks: list[tuple[str, Column]]) -> Column:
    """Comma-separated names of the failed matches, null when all matched."""
    names = F.concat_ws(",", *[F.when(~ok, F.lit(name)) for name, ok in checks])
    return F.when(names != "", names)


def room_booking_candidates(
    details: DataFrame,
    bookings: DataFrame,
    rooms: DataFrame,
    dim_guest: DataFrame,
    dim_hotel: DataFrame,
    dim_room: DataFrame,
    dim_date: DataFrame,
) -> DataFrame:
    """Every booked room with its matches and a ``reason`` (null when it loads)."""
    booking_lookup = bookings.select("booking_id", "guest_id", F.lit(True).alias("_has_booking")).join(
        dim_guest.select("guest_id", "guest_key"), "guest_id", "left"
    ).drop("guest_id")
    current = dim_room.where(F.col("current_flag") == "Y").select("room_id", "room_key")
    room_lookup = (
        rooms.select("room_id", "price", "hotel_id", F.lit(True).alias("_has_room"))
        .join(dim_hotel.select("hotel_id", "hotel_key"), "hotel_id", "left")
        .join(current, "room_id", "left")
        .drop("hotel_id")
    )
    joined = (
        details.join(booking_lookup, "booking_id", "left")
        .join(lookup(room_lookup), "room_id", "left")
        .join(calendar_days(dim_date), F.to_date("checkin_date") == F.col("_day"), "left")
    )
    reason = _missing([
        ("booking", F.col("_has_booking").isNotNull()),
        ("room", F.col("_has_room").isNotNull()),
        ("guest", F.col("guest_key").isNotNull() | F.col("_has_booking").isNull()),
        ("hotel", F.col("hotel_key").isNotNull() | F.col("_has_room").isNull()),
        ("room_version", F.col("room_key").isNotNull() | F.col("_has_room").isNull()),
        ("date", F.col("date_key").isNotNull()),
    ])
    return joined.withColumn(REASON, reason)


def _room_fact_rows(candidates: DataFrame) -> DataFrame:
    return candidates.where(F.col(REASON).isNull()).select(
        "guest_key", "hotel_key", "room_key", "date_key", "booking_id",
        F.col("room_id").alias("booking_detail_id"),
        "duration_days",
        F.col("price").cast("decimal(10,2)").alias("room_price_per_night"),
        (F.col("duration_days") * F.col("price")).cast("decimal(12,2)").alias("calculated_booking_amount"),
    )


def _room_quarantine(candidates: DataFrame, details: DataFrame) -> DataFrame:
    return candidates.where(F.col(REASON).isNotNull()).select(*details.columns, REASON)


def with_missing_matches(quarantine: DataFrame) -> DataFrame:
    """Quarantined booked rooms with their ``reason`` as the list ``missing``."""
    reasons = F.split(REASON, ",")
    names = {"booking": "booking", "guest": "guest", "room": "room", "hotel": "hotel", "date": "day", "room_version": "room_version"}
    missing = F.array_compact(F.array(*[F.when(F.array_contains(reasons, code), F.lit(name)) for code, name in names.items()]))
    return quarantine.withColumn("missing", missing).select(
        "booking_id", "room_id", "duration_days", "checkin_date", "checkout_date", "num_of_guest", "extracted_at", "missing")


def split_room_candidates(candidates: DataFrame, details: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(fact rows, quarantine rows)`` of room-booking candidates."""
    return _room_fact_rows(candidates), _room_quarantine(candidates, details)


def not_loaded_rooms(candidates: DataFrame, fact: DataFrame) -> DataFrame:
    """Candidates whose ``(booking_id, booking_detail_id)`` is not in ``fact``."""
    loaded = fact.select("booking_id", F.col("booking_detail_id").alias("room_id"))
    return candidates.join(loaded, ["booking_id", "room_id"], "left_anti")


def fact_booking_room(details, bookings, rooms, dim_guest, dim_hotel, dim_room, dim_date) -> tuple[DataFrame, DataFrame]:
    """Room-booking fact and its quarantine.

    A booked room loads when it finds its booking, its room, the booking's
    guest, the room's hotel, the room's current version and the calendar day
    of its check-in; it is priced at the room's current price. Returns
    ``(fact, quarantine)``; quarantine rows carry the detail and the missing
    matches.
    """
    cand = room_booking_candidates(details, bookings, rooms, dim_guest, dim_hotel, dim_room, dim_date)
    return _room_fact_rows(cand), _room_quarantine(cand, details)


def fact_booking_room_delta(details, bookings, rooms, dim_guest, dim_hotel, dim_room, dim_date, fact) -> tuple[DataFrame, DataFrame]:
    """New room-fact rows of an incremental run: candidates whose
    ``(booking_id, booking_detail_id)`` is not loaded yet; loaded rows are
    never changed. Returns ``(delta, quarantine)``."""
    cand = room_booking_candidates(details, bookings, rooms, dim_guest, dim_hotel, dim_room, dim_date)
    return split_room_candidates(not_loaded_rooms(cand, fact), details)


def unloaded_rows(delivered: DataFrame, waiting: DataFrame, loaded: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """What a load still has to place, stored: newly delivered rows and those that wait from earlier loads.

    A row delivered again replaces the waiting one. ``loaded`` are the keys
    placed by earlier loads; they are read once, and matched where they lie
    as long as the open rows are few.
    """
    shared_folder(delivered.sparkSession)
    retried = waiting.select(delivered.columns).join(delivered.select(*keys), list(keys), "left_anti")
    rows = delivered.unionByName(retried).checkpoint()
    placed = loaded.select(*keys).join(few(rows.select(*keys)), list(keys), "left_semi").checkpoint()
    return rows.join(placed, list(keys), "left_anti").select(delivered.columns)


def few(keys: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
    """Distinct keys for a join with a much larger table: broadcast unless there are too many."""
    return lookup(keys.distinct(), most)


def lookup(rows: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
    """Stored rows for a join with a much larger table, which stays where it lies unless they are more than ``most``."""
    shared_folder(rows.sparkSession)
    rows = rows.checkpoint()
    return F.broadcast(rows) if rows.count() <= most else rows


def facility_candidates(uses, services, dim_guest, dim_facility, dim_hotel, dim_date) -> DataFrame:
    """Every service use with its matches and a ``reason`` (null when loadable)."""
    service_lookup = (
        services.select("service_id", "hotel_id", "service_price", F.lit(True).alias("_has_service"))
        .join(dim_facility.select(F.col("facility_id").alias("service_id"), "facility_key"), "service_id", "left")
        .join(dim_hotel.select("hotel_id", "hotel_key"), "hotel_id", "left")
        .drop("hotel_id")
    )
    joined = (
        uses.join(service_lookup, "service_id", "left")
        .join(dim_guest.select("guest_id", "guest_key"), "guest_id", "left")
        .join(calendar_days(dim_date), F.to_date("usage_date") == F.col("_day"), "left")
    )
    reason = _missing([
        ("service", F.col("_has_service").isNotNull()),
        ("guest", F.col("guest_key").isNotNull()),
        ("facility", F.col("facility_key").isNotNull() | F.col("_has_service").isNull()),
        ("hotel", F.col("hotel_key").isNotNull() | F.col("_has_service").isNull()),
        ("date", F.col("date_key").isNotNull()),
    ])
    return joined.withColumn(REASON, reason)


def _first_use_per_day(loadable: DataFrame) -> DataFrame:
    """The earliest use of each (guest, facility, day). A grouped ``min`` over a
    struct led by the usage time, combined map-side: a guest using one
    service very often never lands in one task."""
    keys = ["guest_key", "facility_key", "date_key"]
    first = F.min(F.struct("usage_date", "guest_id", "hotel_key", "service_id", "quantity", "service_price", "total_amount"))
    return loadable.groupBy(*keys).agg(first.alias("_f")).select(*keys, "_f.*")


def _facility_fact_rows(firsts: DataFrame) -> DataFrame:
    return firsts.select(
        "guest_key", "facility_key", "hotel_key", "date_key",
        F.col("service_id").alias("facility_booking_id"),
        F.col("quantity").alias("facility_quantity"),
        F.col("service_price").cast("decimal(10,2)").alias("facility_unit_price"),
        F.col("total_amount").cast("decimal(12,2)").alias("facility_total_amount"),
    )


def split_facility_candidates(candidates: DataFrame, uses: DataFrame, loaded_uses: DataFrame | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(fact rows, quarantine rows, loaded uses)`` of facility candidates.

    ``loaded_uses`` are the uses that earlier loads put into the fact, none of
    them among the candidates. Of a day without one, the earliest candidate
    loads and the others repeat its fact key. Of a day with one, no candidate
    loads: one earlier than the loaded use came too late and is skipped, the
    others repeat its key.
    """
    day = ["guest_key", "facility_key", "date_key"]
    origin = ["guest_id", "service_id", "usage_date", *day]
    broken = candidates.where(F.col(REASON).isNotNull()).select(*uses.columns, REASON)
    loadable = candidates.where(F.col(REASON).isNull())
    if loaded_uses is None:
        shared_folder(candidates.sparkSession)
        crowded = few(loadable.groupBy(*day).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(*day))
        competing = loadable.join(crowded, day, "left_semi").checkpoint()
        alone = loadable.join(crowded, day, "left_anti")
        firsts = _first_use_per_day(competing)
        new = alone.select(firsts.columns).unionByName(firsts)
        repeats = competing.join(firsts.select(*day, F.col("usage_date").alias("_first")), day).where(
            F.col("usage_date") != F.col("_first")).withColumn(REASON, F.lit("repeated_fact_key"))
    else:
        firsts = _first_use_per_day(loadable).checkpoint()
        of_days = loaded_uses.select(*day, F.col("usage_date").alias("_taken")).join(few(firsts.select(*day)), day, "left_semi")
        firsts = firsts.join(of_days, day, "left").checkpoint()  # three results read it; the loaded uses are read once
        late = F.col("usage_date").eqNullSafe(F.col("_first")) & (F.col("usage_date") < F.col("_taken"))
        others = loadable.join(firsts.select(*day, F.col("usage_date").alias("_first"), "_taken"), day).where(
            F.col("_taken").isNotNull() | (F.col("usage_date") != F.col("_first")))
        repeats = others.withColumn(REASON, F.when(late, F.lit("day_already_loaded")).otherwise(F.lit("repeated_fact_key")))
        new = firsts.where(F.col("_taken").isNull())
    return _facility_fact_rows(new), broken.unionByName(repeats.select(*uses.columns, REASON)), new.select(*origin)


def fact_facility_booking(uses, services, dim_guest, dim_facility, dim_hotel, dim_date) -> tuple[DataFrame, DataFrame]:
    """Facility fact and its quarantine.

    A use loads when its service, its guest, the service's facility and hotel
    and the calendar day of its usage are all found. Of loadable uses sharing
    guest, service and day only the earliest loads (the warehouse key allows
    one); the later ones are quarantined. The amount is copied, the unit price
    is the service's.
    """
    cand = facility_candidates(uses, services, dim_guest, dim_facility, dim_hotel, dim_date)
    return split_facility_candidates(cand, uses)[:2]


def fact_facility_delta(uses, services, dim_guest, dim_facility, dim_hotel, dim_date, fact) -> DataFrame:
    """New facility-fact rows of an incremental run: earliest uses per guest,
    service and day whose ``(facility_booking_id, guest_key, date_key)`` is not
    loaded yet. A later use of a loaded day is skipped, never merged. The uses of
    loaded days are left out first, so only the few others are grouped by day."""
    cand = facility_candidates(uses, services, dim_guest, dim_facility, dim_hotel, dim_date)
    loaded = fact.select(F.col("facility_booking_id").alias("service_id"), "guest_key", "date_key")
    return fact_facility_booking_rows(cand.join(loaded, ["service_id", "guest_key", "date_key"], "left_anti")).select(*FACILITY_FACT_COLUMNS)


def fact_facility_booking_rows(candidates: DataFrame) -> DataFrame:
    """The earliest loadable use of each guest, service and day as fact rows."""
    return _facility_fact_rows(_first_use_per_day(candidates.where(F.col(REASON).isNull())))


def fact_key_collisions(uses: DataFrame) -> DataFrame:
    """Service uses the facility fact cannot hold: groups of one guest, one
    service and one calendar day with two or more distinct uses."""
    day = F.to_date("usage_date").alias("usage_day")
    distinct_uses = uses.select("guest_id", "service_id", "usage_date").distinct()
    return (
        distinct_uses.groupBy("guest_id", "service_id", day)
        .agg(F.count(F.lit(1)).alias("uses"), F.min("usage_date").alias("first_use"), F.max("usage_date").alias("last_use"))
        .where(F.col("uses") >= 2)
    )
