"""Slowly changing dimension merges on plain Parquet.

A merge joins the source to the dimension once and yields its change set: the
rows that are new or differ, whole and with their surrogate keys, tagged with
the action they received (``inserted``, ``updated`` or ``expired``). The change
set is small and stored; numbering, counts and the rewriting of the dimension
read it from there. Existing surrogate keys never change; new natural keys get
keys continuing from the largest existing key, in ascending natural-key order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innsight.operators.dimensions import full_name, open_version
from innsight.operators.keys import assign_keys, next_key_start
from innsight.session import shared_folder
from innsight.sources.extracts import Timestamp, as_timestamp

ACTION = "_action"


def _differs(a: Column, b: Column) -> Column:
    return ~a.eqNullSafe(b)


def scd1_changes(
    dim: DataFrame,
    source: DataFrame,
    natural_key: str,
    key_col: str,
    updates: dict[str, Column],
    changed: Callable[[Callable[[str], Column], Callable[[str], Column]], Column],
    inserts: dict[str, Column] | None = None,
) -> DataFrame:
    """Change set of a type 1 upsert of ``dim`` from ``source`` (one row per natural key).

    ``updates`` maps the dimension columns a change overwrites to expressions
    over the source row (``F.col("s.x")``); ``changed(d, s)`` decides, from
    column getters of the dimension row and the source row, whether a matched
    row is overwritten. ``inserts`` gives every dimension column of a new row
    (defaults to ``updates``). Dimension rows missing from the source stay.
    """
    shared_folder(dim.sparkSession)
    cols = dim.columns
    inserts = inserts or updates

    def dget(c: str) -> Column:
        return F.col(f"d.{c}")

    def sget(c: str) -> Column:
        return F.col(f"s.{c}")

    is_new = dget(natural_key).isNull()
    values = {c: F.when(is_new, inserts[c]).otherwise(updates.get(c, dget(c))) for c in cols if c not in (natural_key, key_col)}
    values |= {natural_key: sget(natural_key), key_col: dget(key_col)}
    differing = (source.alias("s").join(dim.alias("d"), dget(natural_key) == sget(natural_key), "left")
                 .where(is_new | changed(dget, sget))
                 .select(*[values[c].alias(c) for c in cols], F.when(is_new, F.lit("inserted")).otherwise(F.lit("updated")).alias(ACTION))
                 .checkpoint())
    return with_new_keys(dim, differing, natural_key, key_col)


def with_new_keys(dim: DataFrame, differing: DataFrame, natural_key: str, key_col: str) -> DataFrame:
    """The stored change set with surrogate keys for its inserted rows."""
    inserted = assign_keys(differing.where(F.col(ACTION) == "inserted").drop(key_col), natural_key, key_col, next_key_start(dim, key_col))
    return differing.where(F.col(ACTION) != "inserted").unionByName(inserted).checkpoint()


def apply_changes(dim: DataFrame, changes: DataFrame, key_col: str) -> DataFrame:
    """The dimension with the rows of a change set in place of those of equal surrogate key."""
    return dim.join(changes.select(key_col), key_col, "left_anti").select(dim.columns).unionByName(changes.drop(ACTION))


def scd1_guest_changes(dim: DataFrame, cleansed: DataFrame) -> DataFrame:
    """Guest merge from :func:`cleanse_guest` rows: a matched guest is
    overwritten when the full name differs exactly, or state, country or
    region differ once null reads as one space on both sides."""
    updates = {
        "guest_full_name": full_name(F.col("s.first_name"), F.col("s.last_name")),
        "state": F.col("s.state"),
        "country": F.col("s.country"),
        "region": F.col("s.region"),
    }

    def changed(d, s):
        def blank(c: Column) -> Column:
            return F.coalesce(c, F.lit(" "))

        name = _differs(d("guest_full_name"), full_name(s("first_name"), s("last_name")))
        loc = [blank(d(c)) != blank(s(c)) for c in ("state", "country", "region")]
        return name | loc[0] | loc[1] | loc[2]

    return scd1_changes(dim, cleansed, "guest_id", "guest_key", updates, changed)


def scd1_hotel_changes(dim: DataFrame, hotels: DataFrame) -> DataFrame:
    """Hotel merge: rating, email and phone follow the source when the ratings
    differ (null read as -1), or both emails are set and differ, or both phones
    are set and differ. An email set or cleared alone is not taken, and the
    address of a matched hotel never changes. New hotels take every column."""
    updates = {c: F.col(f"s.{c}") for c in ("rating", "email", "phone")}
    inserts = {c: F.col(f"s.{c}") for c in ("city", "region", "state", "country", "postal_code", "rating", "email", "phone")}

    def changed(d, s):
        minus_one = F.lit(-1).cast("decimal(2,1)")
        rating = F.coalesce(d("rating"), minus_one) != F.coalesce(s("rating"), minus_one)
        email = d("email").isNotNull() & s("email").isNotNull() & (d("email") != s("email"))
        phone = d("phone").isNotNull() & s("phone").isNotNull() & (d("phone") != s("phone"))
        return rating | email | phone

    return scd1_changes(dim, hotels, "hotel_id", "hotel_key", updates, changed, inserts)


def scd1_facility_changes(dim: DataFrame, services: DataFrame) -> DataFrame:
    """Facility merge: name and type follow the service when either differs
    exactly; price changes are ignored."""
    src = services.select(
        F.col("service_id").alias("facility_id"),
        F.col("service_name").alias("facility_name"),
        F.col("service_type").alias("facility_type"),
    )
    updates = {"facility_name": F.col("s.facility_name"), "facility_type": F.col("s.facility_type")}

    def changed(d, s):
        return _differs(d("facility_name"), s("facility_name")) | _differs(d("facility_type"), s("facility_type"))

    return scd1_changes(dim, src, "facility_id", "facility_key", updates, changed)


def scd2_room_changes(dim: DataFrame, rooms: DataFrame, as_of: Timestamp) -> DataFrame:
    """Change set of the type 2 room history.

    Closes the current version of every room whose type (exact) or bed count
    differs in the source: flag ``N`` and expiry ``as_of`` minus one day. Then
    opens a version, effective ``as_of``, for these rooms and for source rooms
    without a current version. Price-only changes and rooms missing from the
    source are left alone.
    """
    shared_folder(dim.sparkSession)
    cols = dim.columns
    source = rooms.select("room_id", F.struct("room_type", "bed_count").alias("_source"))
    current = dim.where(F.col("current_flag") == "Y").select("room_id", F.struct(*cols).alias("_version"))
    is_new = F.col("_version").isNull()
    differs = _differs(F.col("_version.room_type"), F.col("_source.room_type")) | _differs(F.col("_version.bed_count"), F.col("_source.bed_count"))
    differing = source.join(current, "room_id", "left").where(is_new | differs).checkpoint()
    closed = differing.where(~is_new).select("_version.*").withColumns({
        "expiry_date": as_timestamp(as_of) - F.expr("INTERVAL 1 DAY"), "current_flag": F.lit("N"), ACTION: F.lit("expired")})
    opened = differing.select(
        F.lit(None).cast("long").alias("room_key"), "room_id",
        *open_version(F.col("_source.room_type"), F.col("_source.bed_count"), as_timestamp(as_of)), F.lit("inserted").alias(ACTION))
    return with_new_keys(dim, closed.unionByName(opened), "room_id", "room_key")


def scd1_guest(dim: DataFrame, cleansed: DataFrame) -> DataFrame:
    """Next guest dimension snapshot after the type 1 merge."""
    return apply_changes(dim, scd1_guest_changes(dim, cleansed), "guest_key")


def scd1_hotel(dim: DataFrame, hotels: DataFrame) -> DataFrame:
    """Next hotel dimension snapshot after the type 1 merge."""
    return apply_changes(dim, scd1_hotel_changes(dim, hotels), "hotel_key")


def scd1_facility(dim: DataFrame, services: DataFrame) -> DataFrame:
    """Next facility dimension snapshot after the type 1 merge."""
    return apply_changes(dim, scd1_facility_changes(dim, services), "facility_key")


def scd2_expire(dim: DataFrame, rooms: DataFrame, as_of: Timestamp) -> DataFrame:
    """Room dimension after closing changed versions; no row is added."""
    return apply_changes(dim, scd2_room_changes(dim, rooms, as_of).where(F.col(ACTION) == "expired"), "room_key")


def scd2_room(dim: DataFrame, rooms: DataFrame, as_of: Timestamp) -> DataFrame:
    """Room dimension after closing changed versions and opening new ones."""
    return apply_changes(dim, scd2_room_changes(dim, rooms, as_of), "room_key")
