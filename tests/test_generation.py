import datetime as dt

import pytest

from innsight.operators import quality
from innsight.operators.changes import unique_emails
from innsight.operators.profiles import Band, source_profile, spread
from innsight.operators.synth import synth_source
from innsight.sources.schemas import SOURCE_REFERENCES, SOURCE_SCHEMAS, SOURCE_UNIQUE
from tiny_source import base_rows


def test_unique_emails_against_brute_force(spark):
    # made-up guests: one very common name, a name with a space, a null last name and a guest without an address
    rows = [(i, "Ann", "Lee", f"x{i}@mail.test") for i in range(1, 400)]
    rows += [(1000, "Mary Jo", "Ray", "m@other.test"), (1001, "Bo", None, None), (1002, "Ann", "Lee", "a@other.test"),
             (1003, "Ann", "Lee1", None), (1004, "Ann", "Lee12", None)]
    guests = spark.createDataFrame(rows, "guest_id long, first_name string, last_name string, email string")
    got = {r["guest_id"]: r["email"] for r in unique_emails(guests, "hotel.test").collect()}
    names = {gid: f"{first or ''}.{last or ''}".replace(" ", ".").lower() for gid, first, last, _ in rows}
    used, expected = set(names.values()), {}
    for gid in sorted(names):
        if names[gid] not in {names[g] for g in expected}:
            expected[gid] = names[gid]
        else:
            expected[gid] = next(x for n in range(1, 1000) if (x := f"{names[gid]}{n}") not in used)
            used.add(expected[gid])
    assert got == {gid: f"{name}@hotel.test" for gid, name in expected.items()}
    assert len(set(got.values())) == len(got)


def test_generated_source_is_valid_and_repeatable(spark):
    when = dt.datetime(2025, 7, 1, 1, 15)
    delivered = {t: spark.createDataFrame(rows, SOURCE_SCHEMAS[t]) for t, rows in base_rows().items()}
    profile = source_profile(delivered, hotels=20)
    assert profile.job_titles == ["Manager"] and ("Breakfast", "Dining") in profile.services and profile.busiest["guest_services"] == 4 / 6
    tables = synth_source(spark, profile, 7, when)
    assert {t: tables[t].count() for t in ("hotels", "guests", "job_titles", "guest_services")} == {
        "hotels": 20, "guests": 20, "job_titles": 1, "guest_services": 30}
    cols = quality.audit_columns(tables).where("violations > 0").collect()
    keys = quality.audit_unique(tables, list(SOURCE_UNIQUE)).where("duplicate_values > 0").collect()
    refs = quality.audit_foreign_keys(tables, list(SOURCE_REFERENCES)).where("orphans > 0").collect()
    doms = quality.audit_domains(tables).where("violations > 0").collect()
    assert cols == [] and keys == [] and refs == [] and doms == []
    details = tables["booking_details"].collect()
    assert all(r["checkout_date"] == r["checkin_date"] + dt.timedelta(days=r["duration_days"]) for r in details)
    again = synth_source(spark, profile, 7, when)
    for t in SOURCE_SCHEMAS:
        assert sorted(map(tuple, tables[t].collect()), key=str) == sorted(map(tuple, again[t].collect()), key=str), t


def test_busiest_key_is_a_band_of_its_own(spark):
    counts = spark.createDataFrame([(60,), (33,), (4,), (2,), (1,)], "n long")
    assert spread(counts, 10) == [Band(0.0, 0.6), Band(0.1, 0.33), Band(0.1, 0.04), Band(0.1, 0.02), Band(0.1, 0.01)]
    assert spread(counts.limit(0), 10) == [Band(0.0, 0.0), Band(1.0, 1.0)]


def test_generated_rows_follow_the_delivered_distribution(spark, small):
    delivered = {t: spark.read.parquet(f"{small}/{t}.parquet") for t in SOURCE_SCHEMAS}
    profile = source_profile(delivered)
    tables = synth_source(spark, profile, 3, dt.datetime(2025, 7, 1))

    def rates(source):
        """Shares of the busiest guest, of the busiest tenth of hotels and of each room type, and mean measures."""
        uses = source["guest_services"]
        used = uses.join(source["hotel_services"].dropDuplicates(["service_id"]).select("service_id", "hotel_id"), "service_id")
        per_guest = sorted((r["count"] for r in uses.groupBy("guest_id").count().collect()), reverse=True)
        per_hotel = sorted((r["count"] for r in used.groupBy("hotel_id").count().collect()), reverse=True)
        rooms = {r["room_type"]: r["count"] / source["rooms"].count() for r in source["rooms"].groupBy("room_type").count().collect()}
        nights, guests = source["booking_details"].selectExpr("avg(duration_days)", "avg(num_of_guest)").first()
        beds = {r["room_type"]: float(r["beds"]) for r in source["rooms"].groupBy("room_type").agg({"bed_count": "avg"}).toDF("room_type", "beds").collect()}
        return per_guest[0] / sum(per_guest), per_hotel[0] / sum(per_hotel), rooms, nights, guests, beds

    old, new = rates(delivered), rates(tables)
    assert new[0] == pytest.approx(old[0], rel=0.1) and new[1] == pytest.approx(old[1], rel=0.2)
    assert new[3] == pytest.approx(old[3], rel=0.1) and new[4] == pytest.approx(old[4], rel=0.1)
    assert new[2].keys() == old[2].keys() and all(abs(new[2][t] - old[2][t]) < 0.1 for t in old[2])
    assert all(new[5][t] == pytest.approx(old[5][t], abs=0.4) for t in old[5])
