"""Job catalogue: every job as a function of ``(spark, source_root)``.

``source_root`` is a folder holding the delivered source tables as
``<table>.parquet``. Jobs default their points in time to the extracts found
there: the first extract for the initial load, the latest for incremental
runs. Jobs that report on "the warehouse" build it once per session and
source folder, in the shared folder named by ``spark.checkpoint.dir``: the
initial load at the first extract, then one incremental run at the latest. A
new delivery makes the next job build it anew.
"""

from __future__ import annotations

import datetime as dt
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.operators import changes, dimensions, facts, guests, insights, planning, profiles, quality, reports, scd, synth
from innsight.operators.keys import surrogate_keys as number_keys
from innsight.plans import loads
from innsight.plans.quarantine import write_quarantine
from innsight.session import scratch_path
from innsight.streaming import streams
from innsight.streaming.quarantine import QuarantineStream
from innsight.sources.extracts import extract_times as find_extract_times
from innsight.sources.extracts import snapshot, source_scan, source_snapshot
from innsight.sources.schemas import (
    EXTRACT_TABLES, FACT_REFERENCES, MASTER_TABLES, SOURCE_KEYS, SOURCE_REFERENCES, SOURCE_UNIQUE,
    STAFF_TABLES, TRANSACTION_TABLES, WAREHOUSE_UNIQUE,
)
from innsight.sources.storage import FileSystem, Warehouse

ALL_SOURCE_TABLES = EXTRACT_TABLES + STAFF_TABLES


# -- points in time -----------------------------------------------------------------

_TIMES: dict[tuple, list[dt.datetime]] = {}


def delivered_state(spark: SparkSession, root: str) -> tuple:
    """Identifies the session and what the folder holds now, so a new delivery is never missed."""
    files = FileSystem(spark, root)
    return spark.sparkContext.applicationId, root, *(files.state(f"{root.rstrip('/')}/{t}.parquet") for t in ALL_SOURCE_TABLES)


def extract_times(spark: SparkSession, root: str) -> list[dt.datetime]:
    key = delivered_state(spark, root)
    if key not in _TIMES:
        _TIMES[key] = find_extract_times(spark, root)
    return _TIMES[key]


def first_extract(spark: SparkSession, root: str) -> dt.datetime:
    return extract_times(spark, root)[0]


def latest_extract(spark: SparkSession, root: str) -> dt.datetime:
    return extract_times(spark, root)[-1]


def sources_as_of(spark: SparkSession, root: str, as_of, tables=ALL_SOURCE_TABLES) -> dict[str, DataFrame]:
    return {t: source_snapshot(spark, root, t, as_of) for t in tables}


# -- the default warehouse ------------------------------------------------------------

@dataclass
class BuiltWarehouse:
    warehouse: Warehouse
    initial_version: str
    current_version: str
    load_counts: DataFrame
    initial_as_of: dt.datetime
    as_of: dt.datetime
    seconds: dict[str, float]

    def initial(self, table: str) -> DataFrame:
        return self.warehouse.table(table, self.initial_version)

    def table(self, table: str, with_year: bool = False) -> DataFrame:
        return self.warehouse.table(table, self.current_version, with_year=with_year)


_WAREHOUSES: dict[tuple, BuiltWarehouse] = {}


def build_warehouse(spark: SparkSession, root: str, first=None, last=None) -> BuiltWarehouse:
    """Initial load as of ``first`` (default the first extract), then an
    incremental run as of ``last`` (default the latest), into a new folder under
    the shared folder; once per session."""
    key = (*delivered_state(spark, root), first, last)
    if key not in _WAREHOUSES:
        discovering = time.perf_counter()
        first, last = first or first_extract(spark, root), last or latest_extract(spark, root)
        path = scratch_path(spark, "warehouse")
        started = time.perf_counter()
        loads.initial_load(spark, root, path, first)
        wh = Warehouse(spark, path)
        initial_version = wh.current_version()
        loaded = time.perf_counter()
        result = loads.incremental_run(spark, root, path, last)
        seconds = {"extract_discovery": started - discovering, "initial_load": loaded - started,
                   "incremental_load": time.perf_counter() - loaded}
        _WAREHOUSES[key] = BuiltWarehouse(
            wh, initial_version, result.version, result.load_counts, first, last, seconds)
    return _WAREHOUSES[key]


# -- snapshots ----------------------------------------------------------------------

def _snapshot_job(table: str):
    def job(spark: SparkSession, root: str, as_of=None) -> DataFrame:
        return source_snapshot(spark, root, table, as_of or first_extract(spark, root))

    job.__name__ = f"{table}_snapshot"
    job.__doc__ = f"State of ``{table}`` as of a time (default the first extract), one row per key."
    return job


def hotel_snapshot(spark, root, as_of=None):
    """Current hotel master as of ``as_of`` (default the first extract)."""
    return _snapshot_job("hotels")(spark, root, as_of)


def guest_snapshot(spark, root, as_of=None):
    """Current guest master as of ``as_of`` (default the first extract)."""
    return _snapshot_job("guests")(spark, root, as_of)


def room_snapshot(spark, root, as_of=None):
    """Current room master as of ``as_of`` (default the first extract)."""
    return _snapshot_job("rooms")(spark, root, as_of)


def service_snapshot(spark, root, as_of=None):
    """Current service master as of ``as_of`` (default the first extract)."""
    return _snapshot_job("hotel_services")(spark, root, as_of)


def booking_snapshot(spark, root, as_of=None):
    """Bookings known as of ``as_of``, repeated deliveries removed."""
    return _snapshot_job("bookings")(spark, root, as_of)


def booking_detail_snapshot(spark, root, as_of=None):
    """Booked rooms known as of ``as_of``, repeated deliveries removed."""
    return _snapshot_job("booking_details")(spark, root, as_of)


def guest_service_snapshot(spark, root, as_of=None):
    """Service uses known as of ``as_of``, repeated deliveries removed."""
    return _snapshot_job("guest_services")(spark, root, as_of)


def cleanse_guest(spark, root, as_of=None):
    """Cleansed guests as of ``as_of`` (default the latest extract)."""
    return dimensions.cleanse_guest(source_snapshot(spark, root, "guests", as_of or latest_extract(spark, root)))


# -- keys and initial dimensions ---------------------------------------------------------

def surrogate_keys(spark, root, table: str = "guests", column: str | None = None, start: int = 1):
    """Dense keys of the distinct values of a natural key over every extract."""
    df = source_scan(spark, root, table)
    return number_keys(df, column or df.columns[0], start)


def dim_date(spark, root):
    """The warehouse's calendar, one row per day with its holidays and festivals."""
    return build_warehouse(spark, root).table("dim_date")


def dim_guest(spark, root, as_of=None):
    """Initial guest dimension from the guests as of ``as_of``."""
    return dimensions.dim_guest(source_snapshot(spark, root, "guests", as_of or first_extract(spark, root)))


def dim_hotel(spark, root, as_of=None):
    """Initial hotel dimension from the hotels as of ``as_of``."""
    return dimensions.dim_hotel(source_snapshot(spark, root, "hotels", as_of or first_extract(spark, root)))


def dim_room(spark, root, as_of=None):
    """Initial room dimension (one open version per room)."""
    return dimensions.dim_room(source_snapshot(spark, root, "rooms", as_of or first_extract(spark, root)))


def dim_facility(spark, root, as_of=None):
    """Initial facility dimension from the services as of ``as_of``."""
    return dimensions.dim_facility(source_snapshot(spark, root, "hotel_services", as_of or first_extract(spark, root)))


# -- facts ---------------------------------------------------------------------------

def fact_booking_room(spark, root, as_of=None):
    """Room-booking fact of an initial load as of a time (default the first extract)."""
    return build_warehouse(spark, root, first=as_of).initial("fact_booking_room")


def fact_facility_booking(spark, root, as_of=None):
    """Facility fact of an initial load as of a time (default the first extract)."""
    return build_warehouse(spark, root, first=as_of).initial("fact_facility_booking")


def fact_key_collisions(spark, root, as_of=None):
    """Same guest, service and day used more than once (the fact holds one)."""
    uses = source_snapshot(spark, root, "guest_services", as_of or latest_extract(spark, root))
    return facts.fact_key_collisions(uses)


def _incremental_inputs(spark, root, as_of=None):
    built = build_warehouse(spark, root, last=as_of)
    src = sources_as_of(spark, root, built.as_of, EXTRACT_TABLES)
    return built, src


def fact_booking_room_delta(spark, root, as_of=None):
    """Room-fact rows that an incremental run as of a time (default the latest extract) adds to the initial fact."""
    built, src = _incremental_inputs(spark, root, as_of)
    delta, _ = facts.fact_booking_room_delta(
        src["booking_details"], src["bookings"], src["rooms"], built.table("dim_guest"), built.table("dim_hotel"),
        built.table("dim_room"), built.table("dim_date"), built.initial("fact_booking_room"))
    return delta


def fact_facility_delta(spark, root, as_of=None):
    """Facility-fact rows that an incremental run as of a time (default the latest extract) adds to the initial fact."""
    built, src = _incremental_inputs(spark, root, as_of)
    return facts.fact_facility_delta(
        src["guest_services"], src["hotel_services"], built.table("dim_guest"), built.table("dim_facility"),
        built.table("dim_hotel"), built.table("dim_date"), built.initial("fact_facility_booking"))


# -- merges --------------------------------------------------------------------------

def scd1_guest(spark, root, as_of=None):
    """Guest dimension after the type 1 merge of the sources as of ``as_of`` (default the latest extract)."""
    built = build_warehouse(spark, root)
    source = source_snapshot(spark, root, "guests", as_of or built.as_of)
    return scd.scd1_guest(built.initial("dim_guest"), dimensions.cleanse_guest(source))


def scd1_hotel(spark, root, as_of=None):
    """Hotel dimension after the type 1 merge of the sources as of ``as_of`` (default the latest extract)."""
    built = build_warehouse(spark, root)
    return scd.scd1_hotel(built.initial("dim_hotel"), source_snapshot(spark, root, "hotels", as_of or built.as_of))


def scd1_facility(spark, root, as_of=None):
    """Facility dimension after the type 1 merge of the sources as of ``as_of`` (default the latest extract)."""
    built = build_warehouse(spark, root)
    return scd.scd1_facility(built.initial("dim_facility"), source_snapshot(spark, root, "hotel_services", as_of or built.as_of))


def scd2_expire(spark, root, as_of=None):
    """Room dimension with changed rooms' current versions closed."""
    built = build_warehouse(spark, root)
    rooms = source_snapshot(spark, root, "rooms", as_of or built.as_of)
    return scd.scd2_expire(built.initial("dim_room"), rooms, as_of or built.as_of)


def scd2_room(spark, root, as_of=None):
    """Room dimension after expiry and the opening of new versions."""
    built = build_warehouse(spark, root)
    rooms = source_snapshot(spark, root, "rooms", as_of or built.as_of)
    return scd.scd2_room(built.initial("dim_room"), rooms, as_of or built.as_of)


# -- loads ---------------------------------------------------------------------------

def initial_load(spark, root, as_of=None):
    """Full rebuild into a new warehouse folder; rows per table written."""
    return loads.initial_load(spark, root, scratch_path(spark, "warehouse"), as_of or first_extract(spark, root))


def incremental_load(spark, root, as_of=None):
    """Rows per warehouse table after the initial load and one incremental run as of a time (default the latest extract)."""
    built = build_warehouse(spark, root, last=as_of)
    frames = [
        built.table(name).agg(F.count(F.lit(1)).cast("long").alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        for name in loads.LOAD_TABLES
    ]
    return changes.union_all(frames)


def load_counts(spark, root, as_of=None):
    """Rows inserted, updated and expired per table by an incremental run as of a time (default the latest extract)."""
    return build_warehouse(spark, root, last=as_of).load_counts


def backfill_year(spark, root, year: int | None = None, as_of=None):
    """Reloads one year's facts (default the latest year) from the sources as of
    a time (default the latest extract), in a warehouse of its own: rows and revenue before and after."""
    path = scratch_path(spark, "backfilled")
    loads.initial_load(spark, root, path, first_extract(spark, root))
    loads.incremental_run(spark, root, path, latest_extract(spark, root))
    if year is None:
        year = reports.latest_year(Warehouse(spark, path).table("fact_facility_booking")).first()["latest_year"]
    return loads.backfill_year(spark, root, path, year, as_of or latest_extract(spark, root))


def history_replay(spark, root):
    """Replays every extract in time order into a new warehouse: the initial
    load at the first, one incremental run per later extract."""
    path = scratch_path(spark, "replay")
    times = extract_times(spark, root)
    steps = []
    counts = loads.initial_load(spark, root, path, times[0])
    steps.append(counts.select(F.lit(1).alias("step"), F.lit(times[0]).cast("timestamp_ntz").alias("as_of"),
                               "table_name", F.lit("inserted").alias("action"), "rows"))
    for i, t in enumerate(times[1:], start=2):
        result = loads.incremental_run(spark, root, path, t)
        steps.append(result.load_counts.select(F.lit(i).alias("step"), F.lit(t).cast("timestamp_ntz").alias("as_of"),
                                               "table_name", "action", "rows"))
    return changes.union_all(steps)


def warehouse_publish(spark, root):
    """Published versions of the default warehouse, oldest first, with the
    row count of each table: the initial load, then the incremental run."""
    built = build_warehouse(spark, root)
    wh = built.warehouse
    frames = []
    current = wh.current_version()
    for seq, version in wh.published_versions():
        for name in loads.LOAD_TABLES:
            frames.append(wh.table(name, version).agg(F.count(F.lit(1)).cast("long").alias("rows")).select(
                F.lit(seq).alias("sequence"), F.lit(version).alias("version"),
                F.lit(version == current).alias("is_current"), F.lit(name).alias("table_name"), "rows"))
    return changes.union_all(frames)


# -- audits ----------------------------------------------------------------------------

def _audit_inputs(spark, root, as_of=None):
    return sources_as_of(spark, root, as_of or latest_extract(spark, root))


def _warehouse_tables(spark, root) -> dict[str, DataFrame]:
    built = build_warehouse(spark, root)
    return {name: built.table(name) for name in loads.LOAD_TABLES}


def audit_columns(spark, root, as_of=None):
    """Not-null and text-length violations of the sources as of a time (default the latest extract)."""
    return quality.audit_columns(_audit_inputs(spark, root, as_of))


def audit_unique(spark, root, as_of=None):
    """Repeated primary and unique keys of the sources and the warehouse."""
    tables = dict(_audit_inputs(spark, root, as_of))
    tables.update(_warehouse_tables(spark, root))
    return quality.audit_unique(tables, list(SOURCE_UNIQUE) + list(WAREHOUSE_UNIQUE))


def audit_foreign_keys(spark, root, as_of=None):
    """Orphan rows per reference of the sources and of both facts."""
    tables = dict(_audit_inputs(spark, root, as_of))
    tables.update(_warehouse_tables(spark, root))
    return quality.audit_foreign_keys(tables, list(SOURCE_REFERENCES) + list(FACT_REFERENCES))


def audit_domains(spark, root, as_of=None):
    """Values outside the declared lists in the sources and the warehouse."""
    tables = dict(_audit_inputs(spark, root, as_of))
    tables.update(_warehouse_tables(spark, root))
    return quality.audit_domains(tables)


def audit_null_keys(spark, root):
    """Fact rows with a null dimension key."""
    wh = _warehouse_tables(spark, root)
    return quality.audit_null_keys({n: wh[n] for n in ("fact_booking_room", "fact_facility_booking")})


def reconcile_counts(spark, root):
    """Six source-to-warehouse row counts, OK or FAIL."""
    return quality.reconcile_counts(_audit_inputs(spark, root), _warehouse_tables(spark, root))


def reconcile_room_revenue(spark, root):
    """Source room revenue against the room fact's total."""
    src = _audit_inputs(spark, root)
    return quality.reconcile_room_revenue(src["booking_details"], src["rooms"], _warehouse_tables(spark, root)["fact_booking_room"])


def reconcile_facility_revenue(spark, root):
    """Source service-use revenue against the facility fact's total."""
    src = _audit_inputs(spark, root)
    return quality.reconcile_facility_revenue(src["guest_services"], _warehouse_tables(spark, root)["fact_facility_booking"])


def etl_verification(spark, root):
    """The ten post-load checks of the warehouse."""
    return quality.etl_verification(_audit_inputs(spark, root), _warehouse_tables(spark, root))


def spot_sample(spark, root, table: str = "dim_guest", n: int = 5):
    """The first ``n`` rows of a warehouse table by key."""
    return quality.spot_sample(_warehouse_tables(spark, root)[table], table, n)


def email_collisions(spark, root, as_of=None):
    """Guest addresses shared once case and surrounding spaces are ignored."""
    return quality.email_collisions(source_snapshot(spark, root, "guests", as_of or latest_extract(spark, root)))


def source_quarantine(spark, root, as_of=None, out: str | None = None):
    """Splits every source table into clean and rejected rows; writes both
    under ``out`` (a new folder by default) and returns rejected rows per
    table and rule."""
    src = sources_as_of(spark, root, as_of or latest_extract(spark, root))
    return write_quarantine(spark, quality.flag_rejections(src), out or scratch_path(spark, "quarantine"))


# -- streams -------------------------------------------------------------------------------

_STREAMS: dict[tuple, streams.WarehouseStream] = {}


def streamed_warehouse(spark, root) -> streams.WarehouseStream:
    """Runs the delivered-table stream into a new warehouse once per session
    and source folder, processing everything delivered so far."""
    key = delivered_state(spark, root)
    if key not in _STREAMS:
        base = scratch_path(spark, "stream")
        stream = streams.WarehouseStream(spark, f"{base}/landing", f"{base}/warehouse")
        stream.run(root, f"{base}/checkpoint")
        _STREAMS[key] = stream
    return _STREAMS[key]


def stream_fact_booking_room(spark, root):
    """Room fact kept by the continuous load."""
    return streams.streamed_table(streamed_warehouse(spark, root), "fact_booking_room")


def stream_fact_facility_booking(spark, root):
    """Facility fact kept by the continuous load."""
    return streams.streamed_table(streamed_warehouse(spark, root), "fact_facility_booking")


def stream_guest_upsert(spark, root):
    """Guest dimension kept by the continuous load."""
    return streams.streamed_table(streamed_warehouse(spark, root), "dim_guest")


def stream_room_history(spark, root):
    """Room history kept by the continuous load."""
    return streams.streamed_table(streamed_warehouse(spark, root), "dim_room")


def stream_annual_revenue(spark, root):
    """Yearly revenue kept by a stateful stream over the continuous load's facts."""
    stream = streamed_warehouse(spark, root)
    base = f"{stream.warehouse}-revenue"  # a later call goes on from the same checkpoint
    return streams.revenue_stream(spark, stream.warehouse, f"{base}/totals", f"{base}/checkpoint")


def stream_quarantine(spark, root):
    """Rejected rows per table and rule, counted anew with every streamed batch."""
    base = scratch_path(spark, "stream-quarantine")
    stream = QuarantineStream(spark, f"{base}/landing", f"{base}/checked")
    stream.run(root, f"{base}/checkpoint")
    return stream.counts()


# -- change capture ------------------------------------------------------------------------

def source_changes(spark, root, first=None, second=None):
    """Master keys that are new or changed between two extracts."""
    first = first or first_extract(spark, root)
    second = second or latest_extract(spark, root)
    return changes.union_all([
        changes.source_changes(
            source_snapshot(spark, root, t, first), source_snapshot(spark, root, t, second), t, SOURCE_KEYS[t][0])
        for t in MASTER_TABLES
    ])


def late_arrivals(spark, root, cut=None, first_extract=None):
    """Transactions delivered after the first extract for business times
    before its cut-off (default the midnight of the first extract's day)."""
    first = first_extract or extract_times(spark, root)[0]
    cut = cut or dt.datetime.combine(first.date(), dt.time())
    return changes.union_all([
        changes.late_arrivals(t, source_scan(spark, root, t), SOURCE_KEYS[t], cut, first) for t in TRANSACTION_TABLES
    ])


def unique_emails(spark, root, as_of=None, domain: str = "guests.example"):
    """A unique name-based address for every guest, by default of the latest extract."""
    return changes.unique_emails(source_snapshot(spark, root, "guests", as_of or latest_extract(spark, root)), domain)


# -- reports ------------------------------------------------------------------------------

def _facts(spark, root):
    built = build_warehouse(spark, root)
    return built, built.table("fact_booking_room", with_year=True), built.table("fact_facility_booking", with_year=True)


def annual_revenue(spark, root, measure: str = "room"):
    """Revenue per year of the room (default) or the facility fact."""
    built = build_warehouse(spark, root)
    table, col = reports.MEASURES[measure]
    return reports.annual_revenue(built.table(table), col)


def revenue_drill_across(spark, root):
    """Room and facility revenue per year with the grand total."""
    _, room, fac = _facts(spark, root)
    return reports.revenue_drill_across(room, fac)


def annual_growth_report(spark, root):
    """Report 1: yearly revenue and growth."""
    _, room, fac = _facts(spark, root)
    return reports.annual_growth_report(room, fac)


def quarterly_metrics(spark, root):
    """Quarterly revenue, volume and lead time of pre-paid stays."""
    built, room, _ = _facts(spark, root)
    bookings = source_snapshot(spark, root, "bookings", built.as_of, ("booking_id", "payment_date"))
    return reports.quarterly_metrics(room, bookings, built.table("dim_date"))


def quarterly_report(spark, root):
    """Report 2: quarterly performance against the same quarter a year earlier."""
    return reports.quarterly_report(quarterly_metrics(spark, root))


def _report_year(spark, root, year):
    if year is not None:
        return year
    built = build_warehouse(spark, root)
    return reports.latest_year(built.table("fact_facility_booking")).first()["latest_year"]


def latest_year(spark, root):
    """Latest year with facility activity."""
    return reports.latest_year(build_warehouse(spark, root).table("fact_facility_booking"))


def facility_pivot(spark, root, year: int | None = None):
    """Facility revenue per hotel in four category columns for one year."""
    built, _, fac = _facts(spark, root)
    return reports.facility_pivot(fac, built.table("dim_facility"), _report_year(spark, root, year))


def ancillary_per_night(spark, root, year: int | None = None):
    """Ancillary revenue per room night of each hotel in one year."""
    built, room, fac = _facts(spark, root)
    out = reports.ancillary_per_night(room, fac, built.table("dim_facility"), _report_year(spark, root, year))
    return out.select("hotel_key", "room_nights", "ancillary_revenue", "ancillary_per_night")


def peer_rank_report(spark, root, year: int | None = None):
    """Report 3: hotels ranked among peers of equal rating."""
    built, room, fac = _facts(spark, root)
    return reports.peer_rank_report(room, fac, built.table("dim_facility"), built.table("dim_hotel"),
                                    _report_year(spark, root, year))


def hotel_annual_revenue(spark, root):
    """Per hotel and year: nights, room, facility and total revenue."""
    built, room, fac = _facts(spark, root)
    return reports.hotel_annual_revenue(room, fac, built.table("dim_hotel"))


def occupancy_report(spark, root):
    """Monthly occupancy, average rate and revenue per available room of each hotel."""
    built = build_warehouse(spark, root)
    rooms = source_snapshot(spark, root, "rooms", built.as_of)
    return reports.occupancy_report(built.table("fact_booking_room"), built.table("dim_hotel"), rooms)


def stay_folio(spark, root, as_of=None):
    """Bill of every stay as of a time (default the latest extract): room charge and services used."""
    when = as_of or latest_extract(spark, root)
    return guests.stay_folio(*[source_snapshot(spark, root, table, when, columns) for table, columns in guests.FOLIO_COLUMNS.items()])


def guest_retention(spark, root):
    """Guests by the year of their first activity: how many return in each later year and what they spend."""
    built = build_warehouse(spark, root)
    return guests.guest_retention(built.table("fact_booking_room"), built.table("fact_facility_booking"))


def guest_segments(spark, root):
    """How recently, how often and for how much each guest used the hotels, scored in fifths."""
    built = build_warehouse(spark, root)
    return guests.guest_segments(built.table("fact_booking_room"), built.table("fact_facility_booking"), built.table("dim_guest"))


def staff_cost_report(spark, root, year: int | None = None):
    """Staff and salary range of each hotel against its revenue in a year (default the year before the latest)."""
    built, room, fac = _facts(spark, root)
    if year is None:
        latest = _report_year(spark, root, None)
        year = None if latest is None else latest - 1
    revenue = reports.hotel_annual_revenue(reports.in_year(room, year), reports.in_year(fac, year), built.table("dim_hotel"))
    return planning.staff_cost_report(*[source_scan(spark, root, t) for t in ("employees", "departments", "job_titles")], revenue)


def revenue_forecast(spark, root, last_month: str = "2025-07"):
    """Monthly revenue of each hotel forecast for the year after ``last_month``, and for the year up to it as a test."""
    built = build_warehouse(spark, root)
    return planning.revenue_forecast(built.table("fact_booking_room"), built.table("fact_facility_booking"), built.table("dim_hotel"), last_month)


def service_affinity(spark, root):
    """Pairs of a hotel's services that the same guests use."""
    built = build_warehouse(spark, root)
    return guests.service_affinity(built.table("fact_facility_booking"), built.table("dim_hotel"))


def facility_type_revenue(spark, root):
    """Facility revenue, uses and quantity per year and type."""
    built, _, fac = _facts(spark, root)
    return reports.facility_type_revenue(fac, built.table("dim_facility"))


def approx_guest_reach(spark, root):
    """Approximate distinct guests per hotel and year."""
    built, room, fac = _facts(spark, root)
    return reports.approx_guest_reach(room, fac, built.table("dim_hotel"))


def approx_lead_time_quantiles(spark, root):
    """Approximate median and 90th percentile of lead days per quarter."""
    built, room, _ = _facts(spark, root)
    bookings = source_snapshot(spark, root, "bookings", built.as_of, ("booking_id", "payment_date"))
    return reports.approx_lead_time_quantiles(reports.prepaid_stays(room, bookings, built.table("dim_date")))


# -- chart data -------------------------------------------------------------------------

def _cutoff(spark, root):
    _, room, fac = _facts(spark, root)
    return insights.latest_fact_day(room, fac).first()["cutoff"]


def growth_direction(spark, root):
    """Annual growth split into growth and decline."""
    return insights.growth_direction(annual_growth_report(spark, root))


def ytd_growth(spark, root, cutoff: dt.date | None = None):
    """Year-to-date revenue against the same span a year earlier."""
    built, room, fac = _facts(spark, root)
    return insights.ytd_growth(room, fac, built.table("dim_date"), cutoff or _cutoff(spark, root))


def complete_quarters(spark, root, cutoff: dt.date | None = None):
    """Quarterly report rows of finished quarters."""
    return insights.complete_quarters(quarterly_report(spark, root), cutoff or _cutoff(spark, root))


def growth_matrix(spark, root, cutoff: dt.date | None = None):
    """Year by quarter grid of revenue growth labels."""
    cmp = reports.quarterly_comparison(quarterly_metrics(spark, root))
    return insights.growth_matrix(cmp, cutoff or _cutoff(spark, root))


def spend_mix(spark, root, year: int | None = None):
    """Category shares of each hotel's ancillary spend."""
    return insights.spend_mix(peer_rank_report(spark, root, year))


def report_chart_data(spark, root):
    """The chart series of the three reports in one long table: chart name,
    the row's labels and its value."""
    growth = growth_direction(spark, root).select(
        F.lit("growth_direction").alias("chart"), F.col("year").cast("string").alias("x"),
        F.col("direction").alias("series"), F.col("pct_change").alias("value"))
    ytd = ytd_growth(spark, root).select(
        F.lit("ytd_growth").alias("chart"), F.col("year").cast("string").alias("x"),
        F.lit("ytd_growth_pct").alias("series"), F.col("ytd_growth_pct").alias("value"))
    quarters = complete_quarters(spark, root).select(
        F.lit("complete_quarters").alias("chart"), F.concat_ws(" ", F.col("year").cast("string"), "quarter").alias("x"),
        F.lit("room_revenue").alias("series"), F.col("room_revenue").cast("double").alias("value"))
    grid = growth_matrix(spark, root).unpivot("year", ["q1", "q2", "q3", "q4"], "series", "label").select(
        F.lit("growth_matrix").alias("chart"), F.col("year").cast("string").alias("x"), "series",
        F.rtrim("label", F.lit("%")).try_cast("double").alias("value"))
    mix = spend_mix(spark, root).select(
        F.lit("spend_mix").alias("chart"), F.col("label").alias("x"), F.col("category").alias("series"),
        F.col("share_pct").alias("value"))
    return changes.union_all([growth, ytd, quarters, grid, mix])


# -- source generation ------------------------------------------------------------------

GENERATOR_SEED = 20100101


def _delivered_profile(spark, root) -> profiles.Profile:
    return profiles.source_profile(sources_as_of(spark, root, latest_extract(spark, root)))


def _generated_summary(spark, tables: dict[str, DataFrame], out: str) -> DataFrame:
    """Writes generated tables under ``out`` and returns, per table, its rows
    and the violations the column, key, reference and value-list audits find."""
    loads.concurrently({
        name: (lambda name=name, df=df: df.write.mode("overwrite").parquet(f"{out}/{name}.parquet"))
        for name, df in tables.items()
    })
    written = {name: source_scan(spark, out, name) for name in tables}
    cols = quality.audit_columns(written).groupBy(F.col("source_table").alias("table_name")).agg(
        F.sum("violations").alias("v"))
    keys = quality.audit_unique(written, [k for k in SOURCE_UNIQUE if k[0] in written]).groupBy("table_name").agg(
        F.sum("duplicate_rows").alias("v"))
    refs = quality.audit_foreign_keys(written, [r for r in SOURCE_REFERENCES if r[0] in written and r[2] in written])
    refs = refs.groupBy(F.split("child", r"\.")[0].alias("table_name")).agg(F.sum("orphans").alias("v"))
    doms = quality.audit_domains(written).groupBy("table_name").agg(F.sum("violations").alias("v"))
    violations = changes.union_all([cols, keys, refs, doms]).groupBy("table_name").agg(
        F.sum("v").cast("long").alias("violations"))
    rows = changes.union_all([
        df.agg(F.count(F.lit(1)).cast("long").alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        for name, df in written.items()
    ])
    return rows.join(violations, "table_name", "left").select(
        "table_name", "rows", F.coalesce("violations", F.lit(0)).cast("long").alias("violations"))


def synth_master(spark, root, seed: int = GENERATOR_SEED):
    """Generated masters and staff at the volume of the delivered hotels:
    rows and audit violations per table."""
    profile = _delivered_profile(spark, root)
    tables = synth.synth_master(spark, profile, seed, latest_extract(spark, root))
    return _generated_summary(spark, tables, scratch_path(spark, "generated-master"))


def synth_transactions(spark, root, seed: int = GENERATOR_SEED):
    """Generated bookings, booked rooms and service uses over generated
    masters: rows and audit violations per table (references included)."""
    profile = _delivered_profile(spark, root)
    tables = synth.synth_source(spark, profile, seed, latest_extract(spark, root))
    summary = _generated_summary(spark, tables, scratch_path(spark, "generated-transactions"))
    return summary.where(F.col("table_name").isin("bookings", "booking_details", "guest_services"))


def synth_source_data(spark, root, seed: int = GENERATOR_SEED):
    """A complete generated source at the volume of the delivered hotels,
    written for load tests: rows and audit violations per table."""
    profile = _delivered_profile(spark, root)
    tables = synth.synth_source(spark, profile, seed, latest_extract(spark, root))
    return _generated_summary(spark, tables, scratch_path(spark, "generated-source"))


def fact_quarantine(spark, root):
    """Source rows the latest load could not put into a fact, per fact and
    reason (the missing matches, or a repeated fact key)."""
    built = build_warehouse(spark, root)
    frames = [
        built.table(f"quarantine_{fact}").groupBy(F.col("reason")).agg(F.count(F.lit(1)).cast("long").alias("rows"))
        .select(F.lit(fact).alias("table_name"), "reason", "rows")
        for fact in ("fact_booking_room", "fact_facility_booking")
    ]
    return changes.union_all(frames)


def quarantine_fact_booking_room(spark, root, as_of=None):
    """Booked rooms that a load as of a time (default the latest extract) could
    not put into the room fact, each with the list of matches it misses."""
    return facts.with_missing_matches(build_warehouse(spark, root, last=as_of).table("quarantine_fact_booking_room"))
