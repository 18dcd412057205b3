import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from innsight.operators import quality, reports
from innsight.operators.calendar import dim_date
from innsight.sources.schemas import SOURCE_SCHEMAS

FACT_ROOM = ("guest_key long, hotel_key long, room_key long, date_key int, booking_id long, booking_detail_id long, "
             "duration_days int, room_price_per_night decimal(10,2), calculated_booking_amount decimal(12,2)")
FACT_FAC = ("guest_key long, facility_key long, hotel_key long, date_key int, facility_booking_id long, "
            "facility_quantity int, facility_unit_price decimal(10,2), facility_total_amount decimal(12,2)")


def test_audits_count_planted_faults(spark):
    # made-up rows with planted faults: an over-long name, a null phone, a bad rating and type, a repeated key, an orphan
    hotels = spark.createDataFrame([
        (1, None, "+1", D("5.5"), "A", None, "S", "C", "1", None),
        (2, None, None, D("4.0"), "B", None, "S", "C", "2", None),
    ], SOURCE_SCHEMAS["hotels"])
    guests = spark.createDataFrame([
        (7, "Ann", "x" * 51, "a@x.test", "1", "C", None, "S", "C", None, None),
        (7, "Ann", "Lee", "A@X.TEST", "1", "C", None, "S", "C", None, None),
    ], SOURCE_SCHEMAS["guests"])
    rooms = spark.createDataFrame([(10, "suite", 2, D("1.00"), 3, None)], SOURCE_SCHEMAS["rooms"])
    tables = {"hotels": hotels, "guests": guests, "rooms": rooms}
    cols = {(r["source_table"], r["rule"]): r["violations"] for r in quality.audit_columns(tables).collect()}
    assert cols[("guests", "length:last_name")] == 1 and cols[("hotels", "not_null:phone")] == 1
    assert ("hotels", "not_null:email") not in cols and cols[("hotels", "not_null:city")] == 0
    doms = {(r["table_name"], r["column_name"]): r["violations"] for r in quality.audit_domains(tables).collect()}
    assert doms[("hotels", "rating")] == 1 and doms[("rooms", "room_type")] == 1
    uniq = {r["key_columns"]: (r["duplicate_values"], r["duplicate_rows"])
            for r in quality.audit_unique(tables, [("guests", ("guest_id",)), ("guests", ("email",))]).collect()}
    assert uniq["guest_id"] == (1, 2) and uniq["email"] == (0, 0)
    fks = {r["child"]: r["orphans"] for r in
           quality.audit_foreign_keys(tables, [("rooms", "hotel_id", "hotels", "hotel_id")]).collect()}
    assert fks["rooms.hotel_id"] == 1
    emails = quality.email_collisions(guests.withColumn("guest_id", F.monotonically_increasing_id())).collect()
    assert len(emails) == 1 and emails[0]["guests"] == 2


def test_key_audits_group_keys_in_their_own_types(spark):
    uses = spark.createDataFrame([(1, 5), (1, 5), (1, None), (2, 5), (3, 6)], "guest_id long, service_id long")
    guests = spark.createDataFrame([(1,), (2,)], "guest_id long")
    unique = quality.audit_unique({"uses": uses}, [("uses", ("guest_id", "service_id")), ("uses", ("guest_id",))])
    assert [tuple(r) for r in unique.collect()] == [("uses", "guest_id,service_id", 1, 2), ("uses", "guest_id", 1, 3)]
    assert "explode" not in unique._jdf.queryExecution().optimizedPlan().toString()


def test_references_are_checked_one_at_a_time(spark):
    uses = spark.createDataFrame([(1, 5), (1, None), (3, 6), (3, 6)], "guest_id long, service_id long")
    parents = spark.createDataFrame([(1, 5), (1, 5)], "guest_id long, service_id long")
    found = quality.audit_foreign_keys({"uses": uses, "known": parents}, [("uses", c, "known", c) for c in ("guest_id", "service_id")])
    assert [tuple(r) for r in found.collect()] == [("uses.guest_id", "known.guest_id", 2), ("uses.service_id", "known.service_id", 2)]
    assert "explode" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_annual_growth_gap_year_and_missing_side(spark):
    room = spark.createDataFrame([(1, 1, 1, 20100105, 1, 1, 1, D("100.00"), D("100.00")),
                                  (1, 1, 1, 20120105, 2, 1, 1, D("150.00"), D("150.00"))], FACT_ROOM)
    fac = spark.createDataFrame([(1, 1, 1, 20110101, 5, 1, D("10.00"), D("10.00"))], FACT_FAC)
    rows = {r["year"]: r for r in reports.annual_growth_report(room, fac).collect()}
    assert rows[2010]["growth_label"] == "N/A" and rows[2011]["room_revenue"] == D("0.00")
    assert rows[2011]["growth_label"] == "-90.00%" and rows[2012]["previous_total"] == D("10.00")
    assert rows[2012]["growth_label"] == "1400.00%"


def test_quarterly_prepaid_filter_and_lead(spark):
    cal = dim_date(spark, dt.date(2020, 1, 1), dt.date(2021, 12, 31))
    room = spark.createDataFrame([
        (1, 1, 1, 20200111, 1, 1, 1, D("100.00"), D("100.00")),
        (1, 1, 2, 20200111, 1, 2, 1, D("50.00"), D("50.00")),
        (1, 1, 1, 20200111, 2, 1, 1, D("70.00"), D("70.00")),
    ], FACT_ROOM)
    bookings = spark.createDataFrame([
        (1, dt.datetime(2019, 12, 30, 12, 0)),   # 11.5 days ahead
        (2, dt.datetime(2020, 1, 11, 9, 0)),     # paid on the day: left out
    ], "booking_id long, payment_date timestamp_ntz")
    m = reports.quarterly_metrics(room, bookings, cal).collect()
    assert len(m) == 1 and m[0]["bookings"] == 2 and m[0]["room_revenue"] == D("150.00")
    assert m[0]["avg_lead_days"] == pytest.approx(11.5)
    rep = reports.quarterly_report(reports.quarterly_metrics(room, bookings, cal)).collect()[0]
    assert rep["lead_change"] == "+11.5 Days" and rep["rev_growth"] == "N/A" and rep["quarter_rank"] == "#1"


def test_peer_rank_ties_null_rating_and_missing_nights(spark):
    dim_hotel = spark.createDataFrame(
        [(1, 101, "A", None, None, "X", None, D("4.0"), None, None),
         (2, 102, "B", None, None, "X", None, D("4.0"), None, None),
         (3, 103, "C", None, None, "X", None, D("4.0"), None, None),
         (4, 104, "D", None, None, "X", None, None, None, None),
         (5, 105, "E", None, None, "X", None, D("3.0"), None, None)],
        "hotel_key long, hotel_id long, city string, region string, state string, country string, "
        "postal_code string, rating decimal(2,1), email string, phone string")
    dim_fac = spark.createDataFrame([(1, 1, "Spa", "Wellness"), (2, 2, "Bus", "Transport")],
                                    "facility_key long, facility_id long, facility_name string, facility_type string")
    room = spark.createDataFrame([(1, h, 1, 20240301, h, 1, 2, D("1.00"), D("2.00")) for h in (1, 2, 3, 4)], FACT_ROOM)
    fac = spark.createDataFrame([
        (1, 1, 1, 20240301, 1, 1, D("10.00"), D("10.00")),
        (1, 1, 2, 20240301, 1, 1, D("10.00"), D("10.00")),
        (1, 2, 3, 20240301, 2, 1, D("99.00"), D("99.00")),   # only Transport: scores 0
        (1, 1, 5, 20240301, 1, 1, D("10.00"), D("10.00")),   # no room nights: absent
    ], FACT_FAC)
    rows = reports.peer_rank_report(room, fac, dim_fac, dim_hotel, 2024).collect()
    labels = {r["hotel_id"]: r["peer_label"] for r in rows}
    assert labels == {101: "4.0 Star: 1 of 3", 102: "4.0 Star: 1 of 3", 103: "4.0 Star: 3 of 3", 104: " Star: 1 of 1"}
    assert rows[0]["hotel_id"] == 104


def test_approx_guest_reach_against_exact(spark):
    dim_hotel = spark.createDataFrame([(1, 11), (2, 12)], "hotel_key long, hotel_id long")
    room = spark.createDataFrame([(g, 1, 1, 20200101, g, 1, 1, D("1.00"), D("1.00")) for g in range(5000)], FACT_ROOM)
    fac = spark.createDataFrame([(g % 60, 1, 2, 20200101, 1, 1, D("1.00"), D("1.00")) for g in range(300)], FACT_FAC)
    got = {r["hotel_id"]: r["distinct_guests"] for r in reports.approx_guest_reach(room, fac, dim_hotel).collect()}
    assert got[12] == 60.0
    assert abs(got[11] - 5000) / 5000 <= 0.05


def test_lead_time_quantiles_rank_error(spark):
    leads = [float(i) for i in range(1, 1001)]
    df = spark.createDataFrame([(2020, 1, x) for x in leads] + [(2021, 1, float(x)) for x in range(1, 11)],
                               "year int, quarter int, lead_days double")
    got = {r["year"]: (r["lead_p50"], r["lead_p90"]) for r in reports.approx_lead_time_quantiles(df).collect()}
    p50, p90 = got[2020]
    assert abs(p50 - 500) <= 0.01 * 1000 + 1 and abs(p90 - 900) <= 0.01 * 1000 + 1
    assert got[2021] == (5.0, 9.0)


def test_occupancy_counts_nights_in_their_month(spark):
    room = spark.createDataFrame([
        (1, 1, 1, 20200130, 1, 10, 3, D("100.00"), D("300.00")),  # two nights in January, one in February
        (1, 1, 2, 20200131, 2, 10, 1, D("90.00"), D("90.00")),    # the same room again, by another version
        (1, 1, 3, 20200131, 3, 11, 0, D("50.00"), D("0.00")),     # sells no night
        (1, 2, 4, 20200131, 4, 20, 1, D("70.00"), D("70.00")),    # a hotel that offers no room any more
    ], FACT_ROOM)
    hotels = spark.createDataFrame([(1, 7), (2, 8)], "hotel_key long, hotel_id long")
    rooms = spark.createDataFrame([(10, 7), (11, 7)], "room_id long, hotel_id long")
    rows = {(r["hotel_id"], r["year"], r["month"]): tuple(r)[3:] for r in reports.occupancy_report(room, hotels, rooms).collect()}
    assert rows == {
        (7, 2020, 1): (3, 2, 62, pytest.approx(200 / 62), D("290.00"), pytest.approx(290 / 3), pytest.approx(290 / 62)),
        (7, 2020, 2): (1, 1, 58, pytest.approx(100 / 58), D("100.00"), 100.0, pytest.approx(100 / 58)),
        (8, 2020, 1): (1, 1, 0, None, D("70.00"), 70.0, None),
    }
