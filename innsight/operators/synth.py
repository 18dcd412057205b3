"""Seeded generation of a complete hotel source, for load tests.

Every value is a function of (seed, table, row id, column) through a hash,
so the output does not depend on partitioning and a rerun repeats it
exactly. Keys are valid by construction: children pick parents by arithmetic
on generated id ranges, composite keys come from injective mappings instead
of retry loops, and staff stay inside their hotel. Volumes, categories,
amounts, dates and the skew over guests and hotels follow the profile of a
delivered source.
"""

from __future__ import annotations

import datetime as dt
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.operators.changes import unique_emails
from innsight.operators.profiles import Band, Profile
from innsight.sources.schemas import SOURCE_SCHEMAS

UNITS = 1 << 30  # equal parts in which shares are drawn

# Syllables names are built from.
SYLLABLES = ("an", "bel", "cor", "da", "el", "fin", "gar", "hal", "is", "jor", "ka", "lin", "mar", "nor",
             "ol", "per", "quin", "ros", "sal", "tor", "ul", "ven", "wil", "yor", "zan")


def _h(seed: int, table: str, column: str, idx: Column) -> Column:
    return F.xxhash64(F.lit(seed), F.lit(table), F.lit(column), idx)


def _pick(seed, table, column, idx, n: int) -> Column:
    return F.pmod(_h(seed, table, column, idx), F.lit(n))


def _choice(seed, table, column, idx, values) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), (_pick(seed, table, column, idx, len(values)) + 1).cast("int"))


def _name(seed, table, column, idx) -> Column:
    parts = [_choice(seed, table, f"{column}{i}", idx, SYLLABLES) for i in range(3)]
    return F.initcap(F.concat(*parts))


def _weighted(drawn: Column, options: list[tuple[float, Column]]) -> Column:
    """One of the values, each as often as its weight says, for a number drawn below ``UNITS``."""
    upto = list(accumulate(weight for weight, _ in options))
    chosen = options[-1][1]
    for share, (_, value) in reversed(list(zip(upto[:-1], options))):
        chosen = F.when(drawn < int(share / upto[-1] * UNITS), value).otherwise(chosen)
    return chosen


def _category(seed, table, column, idx, counts: dict[str, int]) -> Column:
    return _weighted(_pick(seed, table, column, idx, UNITS), [(n, F.lit(value)) for value, n in counts.items()])


def _key(seed, table, column, idx, keys: int, bands: list[Band]) -> Column:
    """A key from 1 to ``keys``; the first keys are the busiest, as the bands say."""
    options, first, share = [], 0, 0.0
    for band in bands:
        share += band.keys
        first = min(first, keys - 1)
        last = max(first + 1, round(1 + share * (keys - 1)))
        options.append((band.rows, _pick(seed, table, f"{column} in band", idx, min(last, keys) - first) + first + 1))
        first = last
    return _weighted(_pick(seed, table, column, idx, UNITS), options).cast("long")


def _observed(seed, table, column, idx, quantiles: list[float]) -> Column:
    """One of the measured values, for columns with few different ones."""
    return F.element_at(F.lit(quantiles), (_pick(seed, table, column, idx, len(quantiles)) + 1).cast("int"))


def _between(seed, table, column, idx, quantiles: list[float]) -> Column:
    """A value between two neighbouring quantiles, for columns with many different ones."""
    at = _pick(seed, table, column, idx, UNITS) / F.lit(UNITS) * F.lit(len(quantiles) - 1)
    below = F.element_at(F.lit(quantiles), (F.floor(at) + 1).cast("int"))
    above = F.element_at(F.lit(quantiles), F.least(F.floor(at) + 2, F.lit(len(quantiles))).cast("int"))
    return below + (above - below) * (at - F.floor(at))


def _money(seed, table, column, idx, quantiles: list[float]) -> Column:
    return _between(seed, table, column, idx, quantiles).cast("decimal(10,2)")


def _day(seed, table, column, idx, quantiles: list[float]) -> Column:
    return F.date_from_unix_date(F.round(_between(seed, table, column, idx, quantiles)).cast("int"))


def synth_master(spark: SparkSession, profile: Profile, seed: int, extracted_at: dt.datetime) -> dict[str, DataFrame]:
    """Hotels, guests, job titles, departments, rooms, services and employees."""
    ts = F.lit(extracted_at).cast("timestamp_ntz")
    h = profile.hotels
    ids = F.col("id") + 1
    hotels = spark.range(h).select(
        ids.alias("hotel_id"),
        F.concat(F.lit("desk.hotel."), ids.cast("string"), F.lit("@hotels.example")).alias("email"),
        F.concat(F.lit("+1 "), F.lpad(_pick(seed, "h", "phone", ids, 10**7).cast("string"), 7, "0")).alias("phone"),
        _observed(seed, "h", "rating", ids, profile.quantiles["rating"]).cast("decimal(2,1)").alias("rating"),
        _name(seed, "h", "city", ids).alias("city"), F.lit(None).cast("string").alias("region"),
        _name(seed, "h", "state", ids).alias("state"), _name(seed, "h", "country", ids).alias("country"),
        F.lpad(_pick(seed, "h", "post", ids, 10**5).cast("string"), 5, "0").alias("postal_code"), ts.alias("extracted_at"))
    n_guests = profile.rows("guests")
    guests = spark.range(n_guests).select(
        ids.alias("guest_id"), _name(seed, "g", "first", ids).alias("first_name"),
        _name(seed, "g", "last", ids).alias("last_name"), F.lit(None).cast("string").alias("email"),
        F.concat(F.lit("+1 "), F.lpad(_pick(seed, "g", "phone", ids, 10**7).cast("string"), 7, "0")).alias("phone"),
        _name(seed, "g", "city", ids).alias("city"), F.lit(None).cast("string").alias("region"),
        _name(seed, "g", "state", ids).alias("state"), _name(seed, "g", "country", ids).alias("country"),
        F.lpad(_pick(seed, "g", "post", ids, 10**5).cast("string"), 5, "0").alias("postal_code"), ts.alias("extracted_at"))
    addressed = unique_emails(guests)
    guests = guests.drop("email").join(addressed, "guest_id").select(*[f.name for f in SOURCE_SCHEMAS["guests"].fields])
    jobs = spark.createDataFrame([(i + 1, t) for i, t in enumerate(profile.job_titles)], "job_id long, job_title string").select(
        "job_id", "job_title", *[_money(seed, "j", c, F.col("job_id"), profile.quantiles[c]).alias(c) for c in ("min_salary", "max_salary")])
    jobs = jobs.select("job_id", "job_title", F.least("min_salary", "max_salary").alias("min_salary"), F.greatest("min_salary", "max_salary").alias("max_salary"))
    nd = len(profile.departments)
    departments = spark.range(h * nd).select(
        ids.alias("department_id"),
        F.element_at(F.array(*[F.lit(d) for d in profile.departments]), (F.col("id") % nd + 1).cast("int")).alias("department_name"),
        (F.floor(F.col("id") / nd) + 1).alias("hotel_id"))
    n_rooms = profile.rows("rooms")
    kinds = profile.room_types
    room_type = _category(seed, "r", "type", ids, {name: kind.rooms for name, kind in kinds.items()})
    beds = F.coalesce(*[F.when(F.col("room_type") == name, _observed(seed, "r", "beds", F.col("room_id"), kind.beds)) for name, kind in kinds.items()])
    price = F.coalesce(*[F.when(F.col("room_type") == name, _money(seed, "r", "price", F.col("room_id"), kind.prices)) for name, kind in kinds.items()])
    rooms = (spark.range(n_rooms).select(ids.alias("room_id"), room_type.alias("room_type"), F.expr(f"id * {h} div {n_rooms} + 1").alias("hotel_id"))
             .select("room_id", "room_type", beds.cast("int").alias("bed_count"), price.alias("price"), "hotel_id", ts.alias("extracted_at")))
    ns = len(profile.services)
    sold = F.element_at(F.array(*[F.struct(F.lit(n).alias("name"), F.lit(t).alias("type")) for n, t in profile.services]), (F.col("id") % ns + 1).cast("int"))
    services = spark.range(h * ns).select(
        ids.alias("service_id"), F.lit(None).cast("string").alias("description"), sold["name"].alias("service_name"),
        _money(seed, "s", "price", ids, profile.quantiles["service_price"]).alias("service_price"), sold["type"].alias("service_type"),
        (F.floor(F.col("id") / ns) + 1).alias("hotel_id"), ts.alias("extracted_at"))
    employees = spark.range(profile.rows("employees")).select(
        ids.alias("employee_id"), _name(seed, "e", "first", ids).alias("first_name"),
        _name(seed, "e", "last", ids).alias("last_name"),
        F.concat(F.lit("staff."), ids.cast("string"), F.lit("@hotels.example")).alias("email"),
        (_pick(seed, "e", "job", ids, len(profile.job_titles)) + 1).alias("job_id"),
        (F.col("id") % h * nd + _pick(seed, "e", "dept", ids, nd) + 1).alias("department_id"))
    return {"hotels": hotels, "guests": guests, "job_titles": jobs, "departments": departments,
            "rooms": rooms, "hotel_services": services, "employees": employees}


def synth_transactions(masters: dict[str, DataFrame], profile: Profile, seed: int, extracted_at: dt.datetime) -> dict[str, DataFrame]:
    """Bookings, booked rooms and service uses over generated masters, with
    unique composite keys and check-out equal to check-in plus nights."""
    spark = masters["hotels"].sparkSession
    ts = F.lit(extracted_at).cast("timestamp_ntz")
    h = profile.hotels
    n_guests, n_rooms, ns = profile.rows("guests"), profile.rows("rooms"), len(profile.services)
    measured = profile.quantiles
    ids = F.col("id") + 1
    n_book = profile.rows("bookings")
    bookings = spark.range(n_book).select(
        ids.alias("booking_id"), _money(seed, "b", "total", ids, measured["total_price"]).alias("total_price"),
        _category(seed, "b", "method", ids, profile.payment_methods).alias("payment_method"),
        _day(seed, "b", "day", ids, measured["payment_day"]).cast("timestamp_ntz").alias("payment_date"),
        _key(seed, "b", "guest", ids, n_guests, profile.over_guests["bookings"]).alias("guest_id"), ts.alias("extracted_at"))
    # detail i belongs to booking (i mod B) + 1 and takes the k-th room after the booking's first, k = i div B:
    # distinct (booking, room) pairs while k stays below the number of rooms; a hotel's rooms are neighbours
    n_det = min(profile.rows("booking_details"), n_book * n_rooms)
    booking = F.col("id") % n_book + 1
    hotel = _key(seed, "d", "hotel", F.col("booking_id"), h, profile.over_hotels["booking_details"])
    within = _pick(seed, "d", "room", F.col("booking_id"), max(1, n_rooms // h))
    room = F.expr(f"((hotel - 1) * {n_rooms} + {h - 1}) div {h}") + within + F.expr(f"id div {n_book}")
    details = (spark.range(n_det).withColumn("booking_id", booking).withColumn("hotel", hotel).select(
        "booking_id", (room % n_rooms + 1).alias("room_id"),
        _observed(seed, "d", "nights", ids, measured["nights"]).cast("int").alias("duration_days"),
        _day(seed, "d", "day", ids, measured["checkin_day"]).alias("checkin"),
        _observed(seed, "d", "guests", ids, measured["num_of_guest"]).cast("int").alias("num_of_guest"))
        .select("booking_id", "room_id", "duration_days", F.col("checkin").cast("timestamp_ntz").alias("checkin_date"),
                F.date_add("checkin", F.col("duration_days")).cast("timestamp_ntz").alias("checkout_date"), "num_of_guest", ts.alias("extracted_at")))
    # use i happens at start + i x step: strictly increasing times make (guest, service, time) unique
    n_use = profile.rows("guest_services")
    step = max(1, ((profile.end - profile.start).days + 1) * 86_400_000_000 // n_use)
    usage = F.timestamp_add("MICROSECOND", F.col("id") * F.lit(step), F.lit(profile.start).cast("timestamp_ntz"))
    ordered = F.date_sub(F.to_date(usage), _observed(seed, "u", "ahead", ids, measured["days_ahead"]).cast("int"))
    seller = _key(seed, "u", "hotel", ids, h, profile.over_hotels["guest_services"])
    uses = spark.range(n_use).select(
        _key(seed, "u", "guest", ids, n_guests, profile.over_guests["guest_services"]).alias("guest_id"),
        ((seller - 1) * ns + _pick(seed, "u", "service", ids, ns) + 1).alias("service_id"),
        ordered.cast("timestamp_ntz").alias("booking_date"), usage.alias("usage_date"),
        _observed(seed, "u", "qty", ids, measured["quantity"]).cast("int").alias("quantity"))
    priced = uses.join(masters["hotel_services"].select("service_id", "service_price"), "service_id").select(
        "guest_id", "service_id", "booking_date", "usage_date", "quantity",
        (F.col("quantity") * F.col("service_price")).cast("decimal(10,2)").alias("total_amount"), ts.alias("extracted_at"))
    return {"bookings": bookings, "booking_details": details, "guest_services": priced}


def synth_source(spark: SparkSession, profile: Profile, seed: int, extracted_at: dt.datetime) -> dict[str, DataFrame]:
    """A complete source: masters, staff and transactions."""
    masters = synth_master(spark, profile, seed, extracted_at)
    out = dict(masters)
    out.update(synth_transactions(masters, profile, seed, extracted_at))
    return {t: out[t].select(*[F.col(f.name).cast(f.dataType) for f in SOURCE_SCHEMAS[t].fields]) for t in SOURCE_SCHEMAS}
