"""Load pipelines: full rebuild, incremental run and history replay.

Each pipeline writes a new warehouse version, audits the facts it wrote
(every dimension key must find its dimension row and the fact keys must be
unique) and publishes the version only when the audits pass. On failure it
raises and publishes nothing, so readers keep the previous version; a stopped
run leaves only an unpublished folder and a rerun starts again from the last
published version, so nothing is loaded twice.

An incremental run takes up what was delivered since the version it builds on,
and the quarantined rows of that version. Loaded transactions are not joined to
their dimensions again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.operators import calendar, dimensions, facts, quality, scd
from innsight.operators.reports import in_year
from innsight.session import shared_folder
from innsight.sources.extracts import Timestamp, as_timestamp, snapshot, source_scan, source_snapshot
from innsight.sources.schemas import FACT_REFERENCES, FACTS, MASTER_TABLES, SOURCE_KEYS, WAREHOUSE_UNIQUE
from innsight.sources.storage import VersionWriter, Warehouse

BOOKING_LOOKUP = ("booking_id", "guest_id")
LOAD_TABLES = ("dim_date", "dim_guest", "dim_hotel", "dim_room", "dim_facility", "fact_booking_room", "fact_facility_booking")


def concurrently(tasks: dict[str, Callable[[], object]]) -> dict[str, object]:
    """Runs independent writes as concurrent Spark jobs and returns their
    results by name; the first failure is raised after all have finished."""
    with ThreadPoolExecutor(max_workers=max(1, len(tasks))) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: f.result() for name, f in futures.items()}


class LoadError(RuntimeError):
    """A load's audits failed; nothing was published."""


@dataclass
class Source:
    """A folder of delivered source tables.

    Master snapshots are cached for the duration of one load, since
    dimensions, key numbering and fact lookups read them several times;
    leaving the ``with`` block frees them. A lost cached block is recomputed from its
    lineage, so caching never changes a result.
    """

    spark: SparkSession
    root: str

    def __post_init__(self):
        self._cache: dict[tuple[str, object], DataFrame] = {}

    def as_of(self, table: str, when: Timestamp | None, columns: tuple[str, ...] | None = None) -> DataFrame:
        """Snapshot of ``table``; masters (read by a dimension and by the fact
        lookups) are cached, transactions (read once) are not."""
        if table not in MASTER_TABLES:
            return source_snapshot(self.spark, self.root, table, when, columns)
        key = (table, when, columns)
        if key not in self._cache:
            snap = source_snapshot(self.spark, self.root, table, when, columns)
            self._cache[key] = snap.persist(StorageLevel.MEMORY_AND_DISK)
        return self._cache[key]

    def delivered(self, table: str, since: Timestamp | None, when: Timestamp) -> DataFrame:
        """The latest row of each key that was delivered after ``since``, up to ``when``."""
        rows = source_scan(self.spark, self.root, table)
        return snapshot(rows if since is None else rows.where(F.col("extracted_at") > as_timestamp(since)), SOURCE_KEYS[table], when)

    def guests_of(self, details: DataFrame, when: Timestamp) -> DataFrame:
        """The bookings that booked rooms name, with their guests."""
        bookings = source_scan(self.spark, self.root, "bookings").join(facts.few(details.select("booking_id")), "booking_id", "left_semi")
        return snapshot(bookings, SOURCE_KEYS["bookings"], when, BOOKING_LOOKUP)

    def __enter__(self) -> Source:
        return self

    def __exit__(self, *error: object) -> None:
        for df in self._cache.values():
            df.unpersist()
        self._cache.clear()


def _audit_facts(tables: dict[str, DataFrame], new_rows: dict[str, DataFrame]) -> None:
    """Raises :class:`LoadError` when new fact rows miss a dimension row or
    repeat a fact key. Only the rows written by this run are checked: loaded
    rows never change and dimension rows are never deleted."""
    check = dict(tables)
    check.update(new_rows)
    refs = [r for r in FACT_REFERENCES if r[0] in new_rows]
    orphans = quality.audit_foreign_keys(check, refs).where(F.col("orphans") > 0).select(
        F.concat_ws(" ", "child", F.lit("->"), "parent", F.lit("orphans:"), F.col("orphans").cast("string")).alias("p"))
    uniq = [(t, c) for t, c in WAREHOUSE_UNIQUE if t in new_rows]
    dups = quality.audit_unique(check, uniq).where(F.col("duplicate_values") > 0).select(
        F.concat_ws(" ", "table_name", "key_columns", F.lit("repeated keys:"),
                    F.col("duplicate_values").cast("string")).alias("p"))
    problems = [r["p"] for r in orphans.unionByName(dups).collect()]
    if problems:
        raise LoadError("load audit failed: " + "; ".join(problems))


def _row_counts(version: VersionWriter) -> DataFrame:
    """One row per warehouse table of the written version with its row count."""
    frames = [
        version.table(name).agg(F.count(F.lit(1)).cast("long").alias("rows")).select(
            F.lit(name).alias("table_name"), "rows")
        for name in LOAD_TABLES
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def initial_load(
    spark: SparkSession,
    source_root: str,
    warehouse_root: str,
    as_of: Timestamp,
    calendar_start: dt.date = calendar.CALENDAR_START,
    calendar_end: dt.date = calendar.CALENDAR_END,
) -> DataFrame:
    """Full rebuild from the sources as of ``as_of``: calendar, four
    dimensions, two facts and the quarantine of unloadable fact rows, replacing
    the previous warehouse as a whole. Returns ``(table_name, rows)``."""
    v = Warehouse(spark, warehouse_root).begin()
    v.as_of = str(as_of)
    shared_folder(spark)
    with Source(spark, source_root) as src:
        guests, hotels = src.as_of("guests", as_of), src.as_of("hotels", as_of)
        rooms, services = src.as_of("rooms", as_of), src.as_of("hotel_services", as_of)
        dims = concurrently({
            "dim_date": lambda: v.replace("dim_date", calendar.dim_date(spark, calendar_start, calendar_end)),
            "dim_guest": lambda: v.replace_buckets("dim_guest", dimensions.dim_guest(guests)),
            "dim_hotel": lambda: v.replace_buckets("dim_hotel", dimensions.dim_hotel(hotels)),
            "dim_room": lambda: v.replace_buckets("dim_room", dimensions.dim_room(rooms)),
            "dim_facility": lambda: v.replace_buckets("dim_facility", dimensions.dim_facility(services)),
        })
        details, uses = src.as_of("booking_details", as_of), src.as_of("guest_services", as_of)
        _write_facts(v, details, src.as_of("bookings", as_of, BOOKING_LOOKUP), uses, rooms, services, dims, None)
    v.commit()
    _audit_facts(dims, {name: v.table(name) for name in FACTS})
    v.publish()
    return _row_counts(v)


def _write_facts(v: VersionWriter, details: DataFrame, bookings: DataFrame, uses: DataFrame, rooms: DataFrame, services: DataFrame,
                 dims: dict[str, DataFrame], loaded_uses: DataFrame | None, waiting: dict[str, DataFrame] | None = None) -> dict[str, int]:
    """Matches booked rooms and service uses with the dimensions, and writes what
    loads as new fact segments and the rest, with the rows already ``waiting``,
    as the quarantine. Returns the number of new rows.

    The matched rows are read by several writes. They are as many as the
    transactions, so they are kept on disk and leave the memory to the joins."""
    room_cand = facts.room_booking_candidates(details, bookings, rooms, dims["dim_guest"], dims["dim_hotel"], dims["dim_room"], dims["dim_date"])
    fac_cand = facts.facility_candidates(uses, services, dims["dim_guest"], dims["dim_facility"], dims["dim_hotel"], dims["dim_date"])
    candidates = [c.persist(StorageLevel.DISK_ONLY) for c in (room_cand, fac_cand)]
    try:
        room_fact, room_q = facts.split_room_candidates(candidates[0], details)
        fac_fact, fac_q, fac_uses = facts.split_facility_candidates(candidates[1], uses, loaded_uses)
        if waiting:
            room_q = room_q.unionByName(waiting["quarantine_fact_booking_room"])
            fac_q = fac_q.unionByName(waiting["quarantine_fact_facility_booking"])
        return concurrently({
            "fact_booking_room": lambda: v.append("fact_booking_room", room_fact),
            "fact_facility_booking": lambda: v.append("fact_facility_booking", fac_fact),
            "loaded_facility_uses": lambda: v.append("loaded_facility_uses", fac_uses),
            "room_quarantine": lambda: v.replace("quarantine_fact_booking_room", room_q),
            "facility_quarantine": lambda: v.replace("quarantine_fact_facility_booking", fac_q),
        })
    finally:
        for c in candidates:
            c.unpersist()


@dataclass
class IncrementalResult:
    counts: DataFrame
    load_counts: DataFrame
    version: str


def incremental_run(spark: SparkSession, source_root: str, warehouse_root: str, as_of: Timestamp, base: str | None = None) -> IncrementalResult:
    """Merges the dimensions (guests through the cleansing step, hotels,
    rooms as type 2, facilities), then appends the new fact rows, as one new
    version on top of ``base`` (default the published one). The calendar is
    not extended."""
    wh = Warehouse(spark, warehouse_root)
    base = base or wh.current_version()
    if base is None:
        raise LoadError(f"no published warehouse in {warehouse_root} to load into")
    until = wh.loaded_until(base)
    # A run as of an earlier time, or on a version that does not say its own, takes up every delivery.
    since = until if until is not None and until <= str(as_of) else None
    v = wh.begin(base)
    v.as_of = str(as_of)
    shared_folder(spark)
    tallies: list[tuple[str, str, int]] = []

    def merge(name: str, changes: Callable[[DataFrame], DataFrame]) -> DataFrame:
        rows = changes(wh.table(name, base))
        tallies.extend((name, r[scd.ACTION], r["count"]) for r in rows.groupBy(scd.ACTION).count().collect())
        return v.merge(name, rows.drop(scd.ACTION))

    with Source(spark, source_root) as src:
        guests, hotels = src.as_of("guests", as_of), src.as_of("hotels", as_of)
        rooms, services = src.as_of("rooms", as_of), src.as_of("hotel_services", as_of)
        dims = {"dim_date": wh.table("dim_date", base), **concurrently({
            "dim_guest": lambda: merge("dim_guest", lambda dim: scd.scd1_guest_changes(dim, dimensions.cleanse_guest(guests))),
            "dim_hotel": lambda: merge("dim_hotel", lambda dim: scd.scd1_hotel_changes(dim, hotels)),
            "dim_room": lambda: merge("dim_room", lambda dim: scd.scd2_room_changes(dim, rooms, as_of)),
            "dim_facility": lambda: merge("dim_facility", lambda dim: scd.scd1_facility_changes(dim, services)),
        })}
        loaded_rooms = wh.table("fact_booking_room", base).withColumnRenamed("booking_detail_id", "room_id")
        loaded_uses = wh.table("loaded_facility_uses", base)
        open_rows = concurrently({
            name: lambda name=name, fact=fact, loaded=loaded: facts.unloaded_rows(
                src.delivered(name, since, as_of), wh.table(f"quarantine_{fact}", base).where(F.col("extracted_at") <= as_timestamp(as_of)), loaded, SOURCE_KEYS[name])
            for name, fact, loaded in (("booking_details", "fact_booking_room", loaded_rooms), ("guest_services", "fact_facility_booking", loaded_uses))})
        details, uses = open_rows["booking_details"], open_rows["guest_services"]
        inserted = _write_facts(v, details, src.guests_of(details, as_of), uses, rooms, services, dims, loaded_uses)
    _audit_facts(dims, {name: v.segment(name) for name in FACTS})
    v.publish()

    tallies.extend((name, "inserted", inserted[name]) for name in FACTS)
    observed = spark.createDataFrame(tallies, "table_name string, action string, n long")
    return IncrementalResult(_row_counts(v), load_counts(observed), v.version)


LOAD_COUNT_ROWS = (
    ("dim_guest", "inserted"), ("dim_guest", "updated"),
    ("dim_hotel", "inserted"), ("dim_hotel", "updated"),
    ("dim_facility", "inserted"), ("dim_facility", "updated"),
    ("dim_room", "expired"), ("dim_room", "inserted"),
    ("fact_booking_room", "inserted"), ("fact_facility_booking", "inserted"),
)


def load_counts(actions: DataFrame) -> DataFrame:
    """The ten (table, action) counts of an incremental run, zeros included,
    from per-action tallies ``(table_name, action, n)``."""
    spark = actions.sparkSession
    frame = spark.createDataFrame(list(LOAD_COUNT_ROWS), "table_name string, action string")
    return frame.join(actions, ["table_name", "action"], "left").groupBy("table_name", "action").agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"))


def incremental_load(spark: SparkSession, source_root: str, warehouse_root: str, as_of: Timestamp) -> DataFrame:
    """Incremental run; returns ``(table_name, rows)`` after the run."""
    return incremental_run(spark, source_root, warehouse_root, as_of).counts


REVENUE = {"fact_booking_room": "calculated_booking_amount", "fact_facility_booking": "facility_total_amount"}


def _year_totals(v: VersionWriter, year: int, when: str) -> DataFrame:
    """Rows and revenue that both facts hold for a year."""
    frames = [in_year(v.table(fact), year).agg(F.count(F.lit(1)).alias(f"rows_{when}"), F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(22,2)").alias(f"amount_{when}"))
              .select(F.lit(fact).alias("table_name"), "*") for fact, amount in REVENUE.items()]
    return frames[0].unionByName(frames[1])


def backfill_year(spark: SparkSession, source_root: str, warehouse_root: str, year: int, as_of: Timestamp) -> DataFrame:
    """Loads one year's facts anew from the sources as of ``as_of``, with the
    warehouse's own dimensions, and publishes them in place of that year.

    Facts keep the prices and details they were loaded with; this brings a year
    in line with corrected ones. Other years keep their files. A booked room that
    another year holds stays there. The year's quarantined rows are replaced
    too. Returns rows and revenue per fact before and after."""
    wh = Warehouse(spark, warehouse_root)
    base = wh.current_version()
    if base is None:
        raise LoadError(f"no published warehouse in {warehouse_root} to load into")
    v = wh.begin(base)
    v.as_of = wh.loaded_until(base)
    before = _year_totals(v, year, "before")
    for name in (*FACTS, "loaded_facility_uses"):
        v.leave_out_year(name, year)
    dims = {name: wh.table(name, base) for name in LOAD_TABLES if name.startswith("dim_")}
    waiting = {name: wh.table(name, base).where(F.coalesce(F.year(day) != year, F.lit(True)))
               for name, day in (("quarantine_fact_booking_room", "checkin_date"), ("quarantine_fact_facility_booking", "usage_date"))}
    with Source(spark, source_root) as src:
        details = src.as_of("booking_details", as_of).where(F.year("checkin_date") == year)
        elsewhere = v.table("fact_booking_room").select("booking_id", F.col("booking_detail_id").alias("room_id"))
        details = details.join(elsewhere, ["booking_id", "room_id"], "left_anti")
        uses = src.as_of("guest_services", as_of).where(F.year("usage_date") == year)
        _write_facts(v, details, src.as_of("bookings", as_of, BOOKING_LOOKUP), uses, src.as_of("rooms", as_of), src.as_of("hotel_services", as_of), dims, None, waiting)
    _audit_facts(dims, {name: v.segment(name) for name in FACTS})
    v.publish()
    return before.join(_year_totals(v, year, "after"), "table_name").select("table_name", "rows_before", "amount_before", "rows_after", "amount_after")
