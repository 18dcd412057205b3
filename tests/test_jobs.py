"""Jobs over the warehouse of the tiny source, against values worked out by hand."""

import datetime as dt

import pytest

from innsight.operators import guests
from innsight.operators.guests import guest_retention
from innsight.plans import jobs
from tiny_source import T1, write_source


@pytest.fixture(scope="module")
def source(spark):
    return write_source(spark)


def test_unloadable_booked_rooms_name_what_they_miss(spark, source):
    rows = jobs.quarantine_fact_booking_room(spark, source).collect()
    assert {(r["booking_id"], r["room_id"]): r["missing"] for r in rows} == {
        (502, 100): ["guest"], (501, 100): ["day"], (777, 100): ["booking"]}
    assert len(rows) == 3


def test_an_incremental_run_adds_what_the_whole_sources_lack(spark, small):
    for fact, delta in (("fact_booking_room", jobs.fact_booking_room_delta), ("fact_facility_booking", jobs.fact_facility_delta)):
        built = jobs.build_warehouse(spark, small)
        added = built.table(fact).exceptAll(built.initial(fact))
        assert added.count() > 100 and added.exceptAll(delta(spark, small)).isEmpty() and delta(spark, small).exceptAll(added).isEmpty()


def test_calendar_of_the_warehouse(spark, source):
    days = {r["full_date"]: r for r in jobs.dim_date(spark, source).where("year = 2024 and month = 12").collect()}
    assert len(days) == 31 and days[dt.date(2024, 12, 25)]["is_holiday"] == "Y"


def test_merges_and_audits_take_a_point_in_time(spark, source):
    assert jobs.scd1_guest(spark, source, T1).count() == 2 and jobs.scd1_guest(spark, source).count() == 3
    orphans = {r["child"]: r["orphans"] for r in jobs.audit_foreign_keys(spark, source, T1).collect()}
    assert orphans["booking_details.booking_id"] == 0


def test_chart_data_holds_every_chart(spark, source):
    charts = {r["chart"] for r in jobs.report_chart_data(spark, source).select("chart").distinct().collect()}
    assert charts == {"growth_direction", "ytd_growth", "complete_quarters", "growth_matrix", "spend_mix"}


def test_each_service_use_is_billed_to_one_stay(spark, source):
    bills = {(r["booking_id"], r["room_id"]): (r["service_uses"], r["service_charge"], r["total_charge"])
             for r in jobs.stay_folio(spark, source).collect()}
    assert bills == {
        (500, 100): (3, 40, 240), (500, 101): (0, 0, 450),  # two rooms of one booking: the smaller room pays
        (501, 102): (1, 20, 353), (501, 100): (0, 0, 100), (502, 100): (0, 0, 100), (503, 103): (1, 20, 420)}


def test_retention_follows_the_first_year(spark):
    # made-up guests: 1 pauses for a year and returns, 2 never does, 3 starts later
    room = spark.createDataFrame([(1, 20200105, 10), (2, 20200105, 20), (3, 20220105, 5)], "guest_key long, date_key int, calculated_booking_amount int")
    facility = spark.createDataFrame([(1, 20200106, 1), (1, 20220301, 7)], "guest_key long, date_key int, facility_total_amount int")
    rows = sorted(tuple(r) for r in guest_retention(room, facility).collect())
    assert rows == [(2020, 2020, 2, 100.0, 31), (2020, 2022, 1, 50.0, 7), (2022, 2022, 1, 100.0, 5)]


@pytest.mark.parametrize("at_once", [100, 1])
def test_services_used_by_the_same_guests(spark, monkeypatch, at_once):
    monkeypatch.setattr(guests, "SERVICES_AT_ONCE", at_once)
    # made-up uses at one hotel: guests 1 and 2 use services 7 and 8, guest 1 twice, guest 3 uses 7 and 9, guest 4 only 9
    uses = [(1, 7), (1, 7), (1, 8), (2, 7), (2, 8), (3, 7), (3, 9), (4, 9)]
    fact = spark.createDataFrame([(1, g, s) for g, s in uses] + [(2, 1, 50)], "hotel_key long, guest_key long, facility_booking_id long")
    hotels = spark.createDataFrame([(1, 10), (2, 20)], "hotel_key long, hotel_id long")
    rows = {tuple(r) for r in guests.service_affinity(fact, hotels).collect()}
    assert rows == {(10, 7, 8, 3, 2, 2, 2 * 4 / 6), (10, 7, 9, 3, 2, 1, 4 / 6)}


def test_long_stays_are_spread_over_days_only_where_they_are_billed(spark):
    # made-up rows: guest 1 stays from January to March and has a second, shorter stay in February
    def day(month, number):
        return dt.datetime(2024, month, number, 12)

    details = spark.createDataFrame([(1, 7, 32, day(1, 30), day(3, 2)), (2, 7, 1, day(2, 10), day(2, 11))],
                                    "booking_id long, room_id long, duration_days int, checkin_date timestamp_ntz, checkout_date timestamp_ntz")
    bookings = spark.createDataFrame([(1, 1), (2, 1)], "booking_id long, guest_id long")
    rooms = spark.sql("SELECT 7L room_id, 3L hotel_id, CAST(2 AS decimal(10,2)) price")
    services = spark.sql("SELECT 5L service_id, 3L hotel_id")
    uses = spark.createDataFrame([(1, 5, day(*d)) for d in ((1, 29), (1, 30), (1, 31), (2, 1), (2, 10), (2, 11), (2, 12), (2, 29), (3, 2), (3, 3))],
                                 "guest_id long, service_id long, usage_date timestamp_ntz").selectExpr("*", "CAST(1 AS decimal(10,2)) AS total_amount")
    bills = guests.stay_folio(details, bookings, rooms, services, uses)
    assert {r.booking_id: r.service_uses for r in bills.collect()} == {1: 6, 2: 2}
    planned = guests.stay_folio(details, bookings, rooms, services, uses)
    plan = planned._jdf.queryExecution().executedPlan().toString().split("\n")
    spread = next(i for i, line in enumerate(plan) if "Generate explode(sequence(" in line)
    together = plan[max(i for i, line in enumerate(plan[:spread]) if "Exchange" in line) + 1:spread]
    assert any("Aggregate(" in line and "partial_" not in line for line in together)
