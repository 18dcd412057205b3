"""Declared schemas of the operational source and of the star schema.

Parquet enforces no constraint, so the declared rules (not-null columns, text
lengths, value lists, keys and references) are kept here as data and checked by
the audits in :mod:`innsight.operators.quality`.
"""

from __future__ import annotations

from pyspark.sql import types as T

LONG, INT, STR = T.LongType(), T.IntegerType(), T.StringType()
TS, DATE = T.TimestampNTZType(), T.DateType()
MONEY, AMOUNT, RATING = T.DecimalType(10, 2), T.DecimalType(12, 2), T.DecimalType(2, 1)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Source tables. Masters and transactions carry the time of the extract that
# delivered the row; the staff tables are delivered whole.
SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "hotels": _schema(
        ("hotel_id", LONG), ("email", STR), ("phone", STR), ("rating", RATING), ("city", STR),
        ("region", STR), ("state", STR), ("country", STR), ("postal_code", STR), ("extracted_at", TS)),
    "guests": _schema(
        ("guest_id", LONG), ("first_name", STR), ("last_name", STR), ("email", STR), ("phone", STR),
        ("city", STR), ("region", STR), ("state", STR), ("country", STR), ("postal_code", STR),
        ("extracted_at", TS)),
    "rooms": _schema(
        ("room_id", LONG), ("room_type", STR), ("bed_count", INT), ("price", MONEY), ("hotel_id", LONG),
        ("extracted_at", TS)),
    "hotel_services": _schema(
        ("service_id", LONG), ("description", STR), ("service_name", STR), ("service_price", MONEY),
        ("service_type", STR), ("hotel_id", LONG), ("extracted_at", TS)),
    "job_titles": _schema(("job_id", LONG), ("job_title", STR), ("min_salary", MONEY), ("max_salary", MONEY)),
    "departments": _schema(("department_id", LONG), ("department_name", STR), ("hotel_id", LONG)),
    "employees": _schema(
        ("employee_id", LONG), ("first_name", STR), ("last_name", STR), ("email", STR), ("job_id", LONG),
        ("department_id", LONG)),
    "bookings": _schema(
        ("booking_id", LONG), ("total_price", MONEY), ("payment_method", STR), ("payment_date", TS),
        ("guest_id", LONG), ("extracted_at", TS)),
    "booking_details": _schema(
        ("booking_id", LONG), ("room_id", LONG), ("duration_days", INT), ("checkin_date", TS),
        ("checkout_date", TS), ("num_of_guest", INT), ("extracted_at", TS)),
    "guest_services": _schema(
        ("guest_id", LONG), ("service_id", LONG), ("booking_date", TS), ("usage_date", TS),
        ("quantity", INT), ("total_amount", MONEY), ("extracted_at", TS)),
}

# Natural key of each source table; snapshots keep one row per key.
SOURCE_KEYS: dict[str, tuple[str, ...]] = {
    "hotels": ("hotel_id",),
    "guests": ("guest_id",),
    "rooms": ("room_id",),
    "hotel_services": ("service_id",),
    "job_titles": ("job_id",),
    "departments": ("department_id",),
    "employees": ("employee_id",),
    "bookings": ("booking_id",),
    "booking_details": ("booking_id", "room_id"),
    "guest_services": ("guest_id", "service_id", "usage_date"),
}

MASTER_TABLES = ("hotels", "guests", "rooms", "hotel_services")
TRANSACTION_TABLES = ("bookings", "booking_details", "guest_services")
STAFF_TABLES = ("job_titles", "departments", "employees")
EXTRACT_TABLES = MASTER_TABLES + TRANSACTION_TABLES

# Columns the source may leave null; every other column is declared NOT NULL.
NULLABLE_COLUMNS: dict[str, tuple[str, ...]] = {
    "hotels": ("email", "rating", "region"),
    "guests": ("email", "region", "postal_code"),
    "hotel_services": ("description",),
}

# Declared maximum text length, in characters, per column name.
TEXT_LIMITS: dict[str, int] = {
    "first_name": 50, "last_name": 50,
    "email": 100, "city": 100, "region": 100, "state": 100, "country": 100,
    "job_title": 100, "department_name": 100, "service_name": 100, "service_type": 100,
    "phone": 25, "postal_code": 20, "payment_method": 50, "room_type": 50, "description": 255,
}

# Declared value lists of the source and the warehouse: (table, column) -> allowed values.
PAYMENT_METHODS = ("Credit Card", "Debit Card", "Cash", "Bank Transfer")
ROOM_TYPES = ("Single", "Double", "Suite", "Deluxe", "Family")
SERVICE_TYPES = ("Recreation", "Business", "Dining", "Wellness", "Transport", "Convenience")
YES_NO = ("Y", "N")
RATING_RANGE = (1, 5)

# References of the source: (child table, child column, parent table, parent column).
SOURCE_REFERENCES: tuple[tuple[str, str, str, str], ...] = (
    ("rooms", "hotel_id", "hotels", "hotel_id"),
    ("hotel_services", "hotel_id", "hotels", "hotel_id"),
    ("departments", "hotel_id", "hotels", "hotel_id"),
    ("employees", "job_id", "job_titles", "job_id"),
    ("employees", "department_id", "departments", "department_id"),
    ("bookings", "guest_id", "guests", "guest_id"),
    ("booking_details", "booking_id", "bookings", "booking_id"),
    ("booking_details", "room_id", "rooms", "room_id"),
    ("guest_services", "guest_id", "guests", "guest_id"),
    ("guest_services", "service_id", "hotel_services", "service_id"),
)

# Unique keys of the source beyond the primary keys.
SOURCE_UNIQUE: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("hotels", ("hotel_id",)), ("hotels", ("email",)),
    ("guests", ("guest_id",)), ("guests", ("email",)),
    ("rooms", ("room_id",)), ("hotel_services", ("service_id",)),
    ("bookings", ("booking_id",)), ("booking_details", ("booking_id", "room_id")),
    ("guest_services", ("guest_id", "service_id", "usage_date")),
    ("job_titles", ("job_id",)), ("job_titles", ("job_title",)),
    ("departments", ("department_id",)),
    ("employees", ("employee_id",)), ("employees", ("email",)),
)

# Star schema.
WAREHOUSE_SCHEMAS: dict[str, T.StructType] = {
    "dim_date": _schema(
        ("date_key", INT), ("full_date", DATE), ("year", INT), ("quarter", INT), ("month", INT),
        ("month_name", STR), ("day_of_month", INT), ("day_of_year", INT), ("day_of_week", INT),
        ("day_name", STR), ("is_weekend", STR), ("is_holiday", STR), ("week_of_year", INT),
        ("last_day_of_month", DATE), ("festival_event", STR)),
    "dim_guest": _schema(
        ("guest_key", LONG), ("guest_id", LONG), ("guest_full_name", STR), ("state", STR),
        ("country", STR), ("region", STR)),
    "dim_hotel": _schema(
        ("hotel_key", LONG), ("hotel_id", LONG), ("city", STR), ("region", STR), ("state", STR),
        ("country", STR), ("postal_code", STR), ("rating", RATING), ("email", STR), ("phone", STR)),
    "dim_room": _schema(
        ("room_key", LONG), ("room_id", LONG), ("room_type", STR), ("bed_count", INT),
        ("effective_date", TS), ("expiry_date", TS), ("current_flag", STR)),
    "dim_facility": _schema(
        ("facility_key", LONG), ("facility_id", LONG), ("facility_name", STR), ("facility_type", STR)),
    "fact_booking_room": _schema(
        ("guest_key", LONG), ("hotel_key", LONG), ("room_key", LONG), ("date_key", INT),
        ("booking_id", LONG), ("booking_detail_id", LONG), ("duration_days", INT),
        ("room_price_per_night", MONEY), ("calculated_booking_amount", AMOUNT)),
    "fact_facility_booking": _schema(
        ("guest_key", LONG), ("facility_key", LONG), ("hotel_key", LONG), ("date_key", INT),
        ("facility_booking_id", LONG), ("facility_quantity", INT), ("facility_unit_price", MONEY),
        ("facility_total_amount", AMOUNT)),
}

# Which service use each facility fact row came from, appended with the fact,
# so a later load can tell a skipped use of a loaded day from the loaded one.
LINEAGE_SCHEMAS: dict[str, T.StructType] = {
    "loaded_facility_uses": _schema(
        ("guest_id", LONG), ("service_id", LONG), ("usage_date", TS), ("guest_key", LONG), ("facility_key", LONG),
        ("date_key", INT)),
}

DIMENSIONS = ("dim_date", "dim_guest", "dim_hotel", "dim_room", "dim_facility")
# Surrogate keys of the dimensions that merges keep current.
DIMENSION_KEYS = {"dim_guest": "guest_key", "dim_hotel": "hotel_key", "dim_room": "room_key", "dim_facility": "facility_key"}
FACTS = ("fact_booking_room", "fact_facility_booking")
WAREHOUSE_TABLES = DIMENSIONS[1:] + ("dim_date",) + FACTS

# Warehouse keys: table -> key columns checked for uniqueness before publishing.
WAREHOUSE_UNIQUE: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("dim_date", ("full_date",)),
    ("fact_booking_room", ("booking_id", "booking_detail_id")),
    ("fact_facility_booking", ("guest_key", "facility_key", "hotel_key", "date_key")),
)

# Fact references: (fact, key column, dimension, dimension key).
FACT_REFERENCES: tuple[tuple[str, str, str, str], ...] = (
    ("fact_booking_room", "guest_key", "dim_guest", "guest_key"),
    ("fact_booking_room", "hotel_key", "dim_hotel", "hotel_key"),
    ("fact_booking_room", "room_key", "dim_room", "room_key"),
    ("fact_booking_room", "date_key", "dim_date", "date_key"),
    ("fact_facility_booking", "guest_key", "dim_guest", "guest_key"),
    ("fact_facility_booking", "facility_key", "dim_facility", "facility_key"),
    ("fact_facility_booking", "hotel_key", "dim_hotel", "hotel_key"),
    ("fact_facility_booking", "date_key", "dim_date", "date_key"),
)

FACT_KEYS: dict[str, tuple[str, ...]] = {
    "fact_booking_room": ("guest_key", "hotel_key", "room_key", "date_key"),
    "fact_facility_booking": ("guest_key", "facility_key", "hotel_key", "date_key"),
}
