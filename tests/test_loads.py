import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from innsight.operators import dimensions, facts, scd
from innsight.plans import loads
from innsight.sources.extracts import source_snapshot
from innsight.sources.storage import ConcurrentLoadError, Warehouse
from tiny_source import T1, T2, base_rows, write_source


@pytest.fixture(scope="module")
def source(spark):
    return write_source(spark)


@pytest.fixture(scope="module")
def loaded(spark, source):
    root = tempfile.mkdtemp(prefix="innsight-wh-")
    first = {r["table_name"]: r["rows"] for r in loads.initial_load(spark, source, root, T1).collect()}
    run = loads.incremental_run(spark, source, root, T2)
    counts = {(r["table_name"], r["action"]): r["rows"] for r in run.load_counts.collect()}
    return root, first, counts


def rows_by(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_initial_load_counts_and_drops(spark, loaded):
    root, first, _ = loaded
    # two details of booking 500 and one of 501 load; the 2009 check-in and the unknown guest do not
    assert first["fact_booking_room"] == 3
    # two uses of service 1000 by guest 10 on one day: only the earliest loads
    assert first["fact_facility_booking"] == 2
    assert first["dim_date"] == 5844
    q = Warehouse(spark, root).table("quarantine_fact_booking_room", Warehouse(spark, root).published_versions()[0][1])
    reasons = {(r["booking_id"], r["room_id"]): r["reason"] for r in q.collect()}
    assert reasons[(501, 100)] == "date" and reasons[(502, 100)] == "guest"


def test_guest_merge_cleanses_and_keeps_keys(spark, loaded):
    root, _, counts = loaded
    wh = Warehouse(spark, root)
    guests = rows_by(wh.table("dim_guest"), "guest_id")
    assert guests[10]["state"] == "OHIO" and guests[10]["region"] == "N/A" and guests[10]["guest_key"] == 1
    assert guests[12]["guest_key"] == 3
    assert counts[("dim_guest", "inserted")] == 1 and counts[("dim_guest", "updated")] == 2


def test_hotel_merge_rules(spark, loaded):
    root, _, counts = loaded
    hotels = rows_by(Warehouse(spark, root).table("dim_hotel"), "hotel_id")
    assert hotels[1]["email"] is None and hotels[1]["city"] == "Alpha"
    assert hotels[2]["phone"] == "+1 201" and hotels[2]["email"] is None and str(hotels[2]["rating"]) == "3.0"
    assert counts[("dim_hotel", "updated")] == 1


def test_room_history(spark, loaded):
    root, _, counts = loaded
    rooms = Warehouse(spark, root).table("dim_room").collect()
    current = [r for r in rooms if r["current_flag"] == "Y"]
    assert sorted(r["room_id"] for r in current) == [100, 101, 102, 103]
    old = [r for r in rooms if r["room_id"] == 101 and r["current_flag"] == "N"][0]
    new = [r for r in rooms if r["room_id"] == 101 and r["current_flag"] == "Y"][0]
    assert old["expiry_date"] == T2 - dt.timedelta(days=1) and new["effective_date"] == T2
    assert new["room_key"] == 4 and new["bed_count"] == 3
    assert counts[("dim_room", "expired")] == 1 and counts[("dim_room", "inserted")] == 2


def test_fact_deltas(spark, loaded):
    root, _, counts = loaded
    assert counts[("fact_booking_room", "inserted")] == 1
    # the late earlier use of an already loaded day is skipped; guest 12 loads; unknown service does not
    assert counts[("fact_facility_booking", "inserted")] == 1


def test_rerun_changes_nothing(spark, source, loaded):
    root, _, _ = loaded
    again = loads.incremental_run(spark, source, root, T2)
    assert {r["rows"] for r in again.load_counts.collect()} == {0}


def test_failed_load_publishes_nothing(spark, source, monkeypatch):
    root = tempfile.mkdtemp(prefix="innsight-wh-")
    loads.initial_load(spark, source, root, T1)
    wh = Warehouse(spark, root)
    before = wh.current_version()
    split = facts.split_room_candidates

    def without_guest(candidates, details):
        rows, quarantine = split(candidates, details)
        return rows.withColumn("guest_key", F.lit(999).cast("long")), quarantine

    monkeypatch.setattr(facts, "split_room_candidates", without_guest)
    with pytest.raises(loads.LoadError, match="guest_key"):
        loads.incremental_run(spark, source, root, T2)
    assert Warehouse(spark, root).current_version() == before
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()


def test_waiting_rows_load_when_their_matches_arrive(spark):
    rows, later = base_rows(), T2 + dt.timedelta(days=30)
    # made-up third delivery: the missing guest, the missing booking, and a loaded booked room once more
    rows["guests"].append((99, "Di", "Wu", None, "4", "C", None, "Bern", "ch", None, later))
    rows["bookings"].append((777, Decimal(1), "Cash", dt.datetime(2025, 6, 1), 10, later))
    rows["booking_details"].append((500, 100, 9, dt.datetime(2020, 1, 11), dt.datetime(2020, 1, 20), 1, later))
    folder, root = write_source(spark, rows), tempfile.mkdtemp(prefix="innsight-wh-")
    loads.initial_load(spark, folder, root, T1)
    wh = Warehouse(spark, root)
    for when, loaded, waiting in ((T2, {503}, {(502, 100), (501, 100), (777, 100)}), (later, {502, 777}, {(501, 100)})):
        before = wh.manifest()
        loads.incremental_run(spark, folder, root, when)
        new = set(wh.manifest()["fact_booking_room"]) - set(before["fact_booking_room"])
        assert {r["booking_id"] for r in wh.read("fact_booking_room", list(new)).collect()} == loaded
        assert {(r["booking_id"], r["room_id"]) for r in wh.table("quarantine_fact_booking_room").collect()} == waiting
    assert wh.manifest()["dim_hotel"] == before["dim_hotel"] and wh.manifest()["dim_guest"] != before["dim_guest"]


def test_a_merge_rewrites_only_the_buckets_it_touches(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="innsight-wh-"), bucket_rows=10)
    columns = "facility_key long, facility_id long, facility_name string, facility_type string"
    first = wh.begin()
    first.replace_buckets("dim_facility", spark.createDataFrame([(k, 100 + k, "old", "Dining") for k in range(1, 36)], columns))
    first.publish()
    second = wh.begin(first.version)
    merged = second.merge("dim_facility", spark.createDataFrame([(12, 112, "new", "Dining"), (41, 141, "new", "Dining")], columns))
    assert {r.facility_key: r.facility_name for r in merged.collect()} == {k: "new" if k in (12, 41) else "old" for k in [*range(1, 36), 41]}
    assert len(first.paths["dim_facility"]) == 4 and len(second.paths["dim_facility"]) == 5
    assert len(set(first.paths["dim_facility"]) & set(second.paths["dim_facility"])) == 3


def test_second_of_two_loads_from_one_base_publishes_nothing(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="innsight-wh-"))
    first, second = wh.begin(), wh.begin()
    for writer in (first, second):
        writer.replace("dim_guest", spark.range(1))
    first.publish()
    with pytest.raises(ConcurrentLoadError):
        second.publish()
    assert wh.current_version() == first.version


def test_scd1_guest_is_idempotent(spark):
    # made-up guests for the test
    guests = spark.createDataFrame(
        [(1, "A", "B", None, "ohio ", None), (2, "C", None, "X", "Y", "Z")],
        "guest_id long, first_name string, last_name string, state string, country string, region string")
    dim = dimensions.dim_guest(guests.select("guest_id", "first_name", "last_name", "state", "country", "region"))
    cleansed = dimensions.cleanse_guest(guests)
    once = scd.scd1_guest(dim, cleansed)
    assert scd.scd1_guest_changes(once, cleansed).collect() == []
    assert {r["guest_id"]: r["guest_full_name"] for r in once.collect()} == {1: "A B", 2: "C "}


def test_skipped_same_day_use_is_quarantined(spark, loaded):
    root, _, _ = loaded
    wh = Warehouse(spark, root)
    q = {(r["guest_id"], r["service_id"], r["usage_date"].hour): r["reason"]
         for r in wh.table("quarantine_fact_facility_booking").collect()}
    # the late 07:00 use of an already loaded day is skipped; the loaded 08:00 use is not quarantined
    assert q[(10, 1000, 7)] == "day_already_loaded"
    assert (10, 1000, 8) not in q
    assert q[(10, 1000, 19)] == "repeated_fact_key"
    assert q[(10, 9999, 9)] == "service"
    uses = {(r["guest_id"], r["service_id"], r["usage_date"].hour) for r in wh.table("loaded_facility_uses").collect()}
    assert uses == {(10, 1000, 8), (11, 1001, 9), (12, 1001, 9)}


def test_a_year_loaded_anew_follows_corrected_prices(spark, source):
    root = tempfile.mkdtemp(prefix="innsight-wh-")
    loads.initial_load(spark, source, root, T1)
    loads.incremental_run(spark, source, root, T2)
    wh = Warehouse(spark, root)
    others = wh.table("fact_booking_room", with_year=True).where("year != 2020").collect()
    # room 102 now costs 333 instead of 300; the service use of 07:00 takes the place of the later one
    for before, after in ((950, 983), (983, 983)):
        got = {r.table_name: tuple(r)[1:] for r in loads.backfill_year(spark, source, root, 2020, T2).collect()}
        assert got == {"fact_booking_room": (3, before, 3, after), "fact_facility_booking": (2, 30, 2, 30)}
    assert wh.table("fact_booking_room", with_year=True).where("year != 2020").collect() == others
    assert {r["usage_date"].hour for r in wh.table("loaded_facility_uses").where("guest_id = 10").collect()} == {7}
    waiting = [(r["guest_id"], r["service_id"], r["usage_date"].hour) for r in wh.table("quarantine_fact_facility_booking").collect()]
    assert sorted(waiting) == [(10, 1000, 8), (10, 1000, 19), (10, 9999, 9)]
    assert {r["rows"] for r in loads.incremental_run(spark, source, root, T2).load_counts.collect()} == {0}


def test_matched_rows_of_a_load_take_no_memory(spark, source, monkeypatch):
    split, levels = facts.split_room_candidates, []

    def noting(candidates, details):
        levels.append(candidates.storageLevel)
        return split(candidates, details)

    monkeypatch.setattr(facts, "split_room_candidates", noting)
    loads.initial_load(spark, source, tempfile.mkdtemp(prefix="innsight-wh-"), T1)
    assert [(level.useDisk, level.useMemory) for level in levels] == [(True, False)]


def test_loaded_uses_are_read_once(spark):
    # made-up uses: guest 1 used service 5 on a loaded day, guest 2 on a new one
    columns = ("guest_id long, service_id long, usage_date timestamp_ntz, guest_key long, facility_key long, date_key int, "
               "hotel_key long, quantity int, service_price decimal(10,2), total_amount decimal(10,2), reason string")
    rows = [(g, 5, dt.datetime(2024, 1, 2, 9), g, 5, 20240102, 1, 1, Decimal(3), Decimal(3), None) for g in (1, 2)]
    candidates = spark.createDataFrame(rows, columns)
    path = tempfile.mkdtemp(prefix="innsight-uses-") + "/loaded"
    earlier = candidates.where("guest_id = 1").withColumn("usage_date", F.expr("usage_date - INTERVAL 1 HOUR"))
    earlier.select("guest_id", "service_id", "usage_date", "guest_key", "facility_key", "date_key").write.parquet(path)
    parts = facts.split_facility_candidates(candidates, candidates.select("guest_id", "service_id", "usage_date"), spark.read.parquet(path))
    assert [part.inputFiles() for part in parts] == [[], [], []]
    assert [r.guest_key for r in parts[0].collect()] == [2]
    assert [(r.guest_id, r.reason) for r in parts[1].collect()] == [(1, "repeated_fact_key")]


def test_booked_rooms_meet_their_rooms_without_a_shuffle(spark, source, loaded):
    wh = Warehouse(spark, loaded[0])
    details, bookings, rooms = (source_snapshot(spark, source, t, T2) for t in ("booking_details", "bookings", "rooms"))
    dims = [wh.table(f"dim_{name}") for name in ("guest", "hotel", "room", "date")]
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the rooms were too large for Spark's own estimate
    try:
        plan = facts.room_booking_candidates(details, bookings, rooms, *dims)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin [room_id" in plan


def test_uses_of_loaded_days_are_left_out_before_grouping(spark, source, loaded):
    wh = Warehouse(spark, loaded[0])
    uses, services = (source_snapshot(spark, source, t, T2) for t in ("guest_services", "hotel_services"))
    dims = [wh.table(f"dim_{name}") for name in ("guest", "facility", "hotel", "date")]
    fact = wh.table("fact_facility_booking")
    delta = facts.fact_facility_delta(uses, services, *dims, fact.where("guest_key > 1"))
    plan = delta._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("min(struct") < plan.index("LeftAnti")
    assert {r.guest_key for r in delta.collect()} == {r.guest_key for r in fact.where("guest_key <= 1").collect()}
