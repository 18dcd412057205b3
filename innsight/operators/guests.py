"""What guests do: their bills by stay, their return by cohort, their value and the services they combine."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from innsight.functions.dates import year_from_key
from innsight.operators.keys import number_rows
from innsight.session import shared_folder

SERVICES_AT_ONCE = 100
SEGMENTS = 5
# What a bill needs of each source table besides its key, in the order of stay_folio's tables.
FOLIO_COLUMNS = {
    "booking_details": ("duration_days", "checkin_date", "checkout_date"),
    "bookings": ("guest_id",),
    "rooms": ("hotel_id", "price"),
    "hotel_services": ("hotel_id",),
    "guest_services": ("total_amount",),
}


def stay_folio(details: DataFrame, bookings: DataFrame, rooms: DataFrame, services: DataFrame, uses: DataFrame) -> DataFrame:
    """The room charge of every stay and the services its guest used during it.

    A use belongs to a stay of its guest at the service's hotel on that day; of
    several, to the one that began last, then to the smallest booking and room.
    Stays and uses are dealt out together by guest, hotel and month, and only there
    spread over days, so that a long stay moves once or twice. Of each day the stay is
    chosen and the uses are summed, so a guest with very many of both makes no pairs of them.
    """
    stays = details.join(bookings.select("booking_id", "guest_id"), "booking_id").join(
        rooms.select("room_id", "hotel_id", "price"), "room_id").select(
        "booking_id", "room_id", "guest_id", "hotel_id", F.to_date("checkin_date").alias("checkin_day"),
        F.to_date("checkout_date").alias("checkout_day"),
        (F.col("duration_days") * F.col("price")).cast("decimal(12,2)").alias("room_charge"))
    place = ["guest_id", "hotel_id", "month"]
    first_month = F.trunc("checkin_day", "month")
    staying = stays.where("checkin_day <= checkout_day").select(
        "*", F.explode(F.sequence(first_month, F.col("checkout_day"), F.expr("INTERVAL 1 MONTH"))).alias("month")).select(
        *place, F.greatest("month", "checkin_day").alias("first_day"), F.least(F.last_day("month"), "checkout_day").alias("last_day"),
        F.struct((-F.unix_date("checkin_day")).alias("latest"), "booking_id", "room_id").alias("stay"))
    used = uses.join(services.select("service_id", "hotel_id"), "service_id").withColumn("first_day", F.to_date("usage_date")).select(
        "guest_id", "hotel_id", F.trunc("first_day", "month").alias("month"), "first_day", F.col("first_day").alias("last_day"),
        F.lit(1).cast("long").alias("uses"), F.col("total_amount").alias("amount"))
    days = staying.unionByName(used, allowMissingColumns=True).repartition(*place).select(
        *place, F.explode(F.sequence("first_day", "last_day")).alias("day"), "stay", "uses", "amount")
    charges = days.groupBy(*place, "day").agg(F.min("stay").alias("stay"), F.sum("uses").alias("uses"), F.sum("amount").alias("amount")).where(
        "stay IS NOT NULL AND uses > 0").groupBy("stay.booking_id", "stay.room_id").agg(
        F.sum("uses").alias("service_uses"), F.sum("amount").cast("decimal(22,2)").alias("service_charge"))
    none = F.lit(0).cast("decimal(22,2)")
    return stays.join(charges, ["booking_id", "room_id"], "left").select(
        "booking_id", "room_id", "guest_id", "hotel_id", "checkin_day", "room_charge",
        F.coalesce("service_uses", F.lit(0).cast("long")).alias("service_uses"),
        F.coalesce("service_charge", none).alias("service_charge"),
        (F.col("room_charge") + F.coalesce("service_charge", none)).cast("decimal(23,2)").alias("total_charge"))


def guest_activity(room_fact: DataFrame, facility_fact: DataFrame) -> DataFrame:
    """The rows of both facts as guest, day and amount."""
    return room_fact.select("guest_key", "date_key", F.col("calculated_booking_amount").alias("amount")).unionByName(
        facility_fact.select("guest_key", "date_key", F.col("facility_total_amount").alias("amount")))


def guest_retention(room_fact: DataFrame, facility_fact: DataFrame) -> DataFrame:
    """Of the guests first active in a year, how many are active in each year
    from then on, and the revenue they bring."""
    yearly = guest_activity(room_fact, facility_fact).groupBy("guest_key", year_from_key(F.col("date_key")).alias("year")).agg(F.sum("amount").alias("amount"))
    cohorts = yearly.withColumn("cohort_year", F.min("year").over(Window.partitionBy("guest_key")))
    counted = cohorts.groupBy("cohort_year", "year").agg(
        F.count(F.lit(1)).alias("guests"), F.sum("amount").cast("decimal(23,2)").alias("revenue"))
    size = F.max(F.when(F.col("year") == F.col("cohort_year"), F.col("guests"))).over(Window.partitionBy("cohort_year"))
    return counted.select("cohort_year", "year", "guests", (100.0 * F.col("guests") / size).alias("retention_pct"), "revenue")


def guest_segments(room_fact: DataFrame, facility_fact: DataFrame, dim_guest: DataFrame) -> DataFrame:
    """Scores from 1 to 5 of how recently, how often and for how much each guest used the hotels.

    A score is 1 plus the whole fifths of all guests that have a smaller value,
    so equal values score alike. The fifths are found among the different
    values of each measure; only the smallest value of each score is collected.
    """
    daily = guest_activity(room_fact, facility_fact).groupBy("guest_key", "date_key").agg(F.sum("amount").alias("amount"))
    guests = daily.groupBy("guest_key").agg(
        F.to_date(F.max("date_key").cast("string"), "yyyyMMdd").alias("last_active"), F.count(F.lit(1)).alias("active_days"),
        F.sum("amount").cast("decimal(23,2)").alias("spend")).join(dim_guest.select("guest_key", "guest_id"), "guest_key")
    shared_folder(guests.sparkSession)
    guests = guests.checkpoint()  # read for the fifths and for the result
    measures = {"recency": F.unix_date("last_active"), "frequency": F.col("active_days"), "spend": F.col("spend")}
    measured = guests.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("measure"), value.cast("decimal(23,2)").alias("value")) for name, value in measures.items()])).alias("m"))
    values = measured.groupBy("m.measure", "m.value").agg(F.count(F.lit(1)).alias("guests"))
    lower = number_rows(values, "value", "lower", 0, partition_by=("measure",), weight="guests")
    score = F.floor(SEGMENTS * F.col("lower") / F.lit(max(1, guests.count()))) + 1
    starts = lower.groupBy("measure", score.alias("score")).agg(F.min("value").alias("value")).collect()

    def scored(name: str):
        own = sorted((r["score"], r["value"]) for r in starts if r["measure"] == name)
        found = F.lit(1)
        for number, value in own:
            found = F.when(measures[name] >= F.lit(value), number).otherwise(found)
        return found.cast("int").alias(f"{name}_score")

    return guests.select("guest_id", "last_active", "active_days", "spend", *[scored(name) for name in measures])


def service_affinity(facility_fact: DataFrame, dim_hotel: DataFrame) -> DataFrame:
    """Pairs of a hotel's services that the same guests use, and how much more often than by chance.

    ``lift`` is the number of guests of both services over that expected if
    guests chose them independently. How often a guest uses a service does not
    matter. The pairs of a guest with very many services are made in several tasks.
    """
    used = facility_fact.join(dim_hotel.select("hotel_key", "hotel_id"), "hotel_key").select(
        "hotel_id", "guest_key", F.col("facility_booking_id").alias("service")).distinct()
    guests = used.groupBy("hotel_id", "guest_key").agg(F.ceil(F.count("*") / SERVICES_AT_ONCE).cast("int").alias("parts"))
    split = used.join(guests.where("parts > 1"), ["hotel_id", "guest_key"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    first = split.select("hotel_id", "guest_key", F.col("service").alias("service_a"), F.pmod(F.xxhash64("service"), "parts").cast("int").alias("part"))
    second = split.select("hotel_id", "guest_key", F.col("service").alias("service_b"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    both = first.join(second, ["hotel_id", "guest_key", "part"]).where("service_a < service_b").groupBy("hotel_id", "service_a", "service_b").agg(
        F.count("*").alias("guests_both"))
    of_service = used.groupBy("hotel_id", "service").agg(F.count("*").alias("guests"))
    of_hotel = guests.groupBy("hotel_id").agg(F.count("*").alias("_guests"))
    counted = both.join(of_hotel, "hotel_id")
    for side in ("a", "b"):
        counted = counted.join(of_service.select("hotel_id", F.col("service").alias(f"service_{side}"), F.col("guests").alias(f"guests_{side}")), ["hotel_id", f"service_{side}"])
    lift = F.col("guests_both").cast("double") * F.col("_guests") / (F.col("guests_a").cast("double") * F.col("guests_b"))
    return counted.select("hotel_id", "service_a", "service_b", "guests_a", "guests_b", "guests_both", lift.alias("lift"))
