"""Data quality: the source's declared constraints re-aimed as audits, and
the post-load reconciliation of the warehouse against its sources.

Every audit returns small tables of counts, one row per rule, zeros included.
All column rules of a table are counted in one aggregate. Key and reference
checks group one key at a time; reference checks pre-aggregate the child keys (so
a key held by a third of the rows shrinks to one row per task) before the anti-join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innsight.sources.schemas import (
    FACT_KEYS, NULLABLE_COLUMNS, PAYMENT_METHODS, RATING_RANGE, ROOM_TYPES, SERVICE_TYPES,
    SOURCE_REFERENCES, SOURCE_SCHEMAS, TEXT_LIMITS, YES_NO,
)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _stack(agg: DataFrame, names: list[str], label_cols: dict[str, list[str]], value: str) -> DataFrame:
    """Turns a one-row aggregate with columns ``c0..cn`` into rows."""
    rows = F.explode(F.array(*[
        F.struct(*[F.lit(vals[i]).alias(k) for k, vals in label_cols.items()], F.col(n).cast("long").alias(value))
        for i, n in enumerate(names)
    ])).alias("_r")
    return agg.select(rows).select("_r.*")


# -- column rules ---------------------------------------------------------------

def column_rules(table: str, columns: list[str]) -> list[tuple[str, Column]]:
    """(rule name, violation test) of a source table: not-null and length rules."""
    rules: list[tuple[str, Column]] = []
    nullable = NULLABLE_COLUMNS.get(table, ())
    for c in columns:
        if c == "extracted_at":
            continue
        if c not in nullable:
            rules.append((f"not_null:{c}", F.col(c).isNull()))
    for c in columns:
        if c in TEXT_LIMITS:
            rules.append((f"length:{c}", F.col(c).isNotNull() & (F.char_length(F.col(c)) > TEXT_LIMITS[c])))
    return rules


def audit_columns(sources: dict[str, DataFrame]) -> DataFrame:
    """Not-null and maximum-length violations per source table and rule."""
    frames = []
    for table, df in sources.items():
        rules = column_rules(table, [f.name for f in SOURCE_SCHEMAS[table].fields])
        names = [f"c{i}" for i in range(len(rules))]
        agg = df.agg(*[F.count_if(test).alias(n) for n, (_, test) in zip(names, rules)])
        frames.append(_stack(agg, names, {"source_table": [table] * len(rules), "rule": [r for r, _ in rules]}, "violations"))
    return _union(frames)


# -- value lists ----------------------------------------------------------------

def domain_rules() -> list[tuple[str, str, Column]]:
    """(table, column, violation test) of the declared value lists; null passes."""
    lo, hi = RATING_RANGE
    return [
        ("hotels", "rating", F.col("rating").isNotNull() & ~F.col("rating").between(lo, hi)),
        ("bookings", "payment_method", F.col("payment_method").isNotNull() & ~F.col("payment_method").isin(*PAYMENT_METHODS)),
        ("rooms", "room_type", F.col("room_type").isNotNull() & ~F.col("room_type").isin(*ROOM_TYPES)),
        ("hotel_services", "service_type", F.col("service_type").isNotNull() & ~F.col("service_type").isin(*SERVICE_TYPES)),
        ("dim_room", "current_flag", F.col("current_flag").isNotNull() & ~F.col("current_flag").isin(*YES_NO)),
        ("dim_date", "is_weekend", F.col("is_weekend").isNotNull() & ~F.col("is_weekend").isin(*YES_NO)),
        ("dim_date", "is_holiday", F.col("is_holiday").isNotNull() & ~F.col("is_holiday").isin(*YES_NO)),
    ]


def audit_domains(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows outside their declared value list, per (table, column); exact match."""
    frames = []
    by_table: dict[str, list[tuple[str, Column]]] = {}
    for table, column, test in domain_rules():
        if table in tables:
            by_table.setdefault(table, []).append((column, test))
    for table, rules in by_table.items():
        names = [f"c{i}" for i in range(len(rules))]
        agg = tables[table].agg(*[F.count_if(t).alias(n) for n, (_, t) in zip(names, rules)])
        frames.append(_stack(agg, names, {"table_name": [table] * len(rules), "column_name": [c for c, _ in rules]}, "violations"))
    return _union(frames)


# -- keys -------------------------------------------------------------------------

def audit_unique(tables: dict[str, DataFrame], keys: list[tuple[str, tuple[str, ...]]]) -> DataFrame:
    """Primary and unique keys: how many values two or more rows hold, and how many rows these are.

    Each key is grouped in its own columns and types, which keeps a task's
    groups small. Rows with a null key part take no part."""
    frames = []
    for table, cols in keys:
        if table in tables:
            whole = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
            held = tables[table].where(whole).groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
            frames.append(held.agg(
                F.count(F.lit(1)).alias("duplicate_values"), F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("duplicate_rows"),
            ).select(F.lit(table).alias("table_name"), F.lit(",".join(cols)).alias("key_columns"), "duplicate_values", "duplicate_rows"))
    return _union(frames)


# -- references -----------------------------------------------------------------

def orphan_count(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """One-row frame: child rows whose non-null key finds no parent row."""
    counts = child.where(F.col(child_col).isNotNull()).groupBy(F.col(child_col).alias("_k")).agg(
        F.count(F.lit(1)).alias("_n"))
    parents = parent.select(F.col(parent_col).alias("_k")).distinct()
    missing = counts.join(parents, "_k", "left_anti")
    return missing.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("orphans"))


def audit_foreign_keys(tables: dict[str, DataFrame], refs: list[tuple[str, str, str, str]]) -> DataFrame:
    """Orphans per reference: ``child`` and ``parent`` as ``table.column``.

    Each reference is checked on its own, so a task holds the key values of one column at a time."""
    return _union([
        orphan_count(tables[c], cc, tables[p], pc).select(F.lit(f"{c}.{cc}").alias("child"), F.lit(f"{p}.{pc}").alias("parent"), "orphans")
        for c, cc, p, pc in refs if c in tables and p in tables
    ])


# -- reconciliation ---------------------------------------------------------------

def status(ok: Column) -> Column:
    return F.when(ok, F.lit("OK")).otherwise(F.lit("FAIL"))


def null_key_rows(fact: DataFrame, name: str) -> DataFrame:
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in FACT_KEYS[name]])
    return fact.agg(F.count_if(any_null).cast("long").alias("null_key_rows"))


def audit_null_keys(facts: dict[str, DataFrame]) -> DataFrame:
    """Fact rows with any null dimension key, per fact, OK when none."""
    return _union([
        null_key_rows(df, name).select(F.lit(name).alias("table_name"), "null_key_rows",
                                       status(F.col("null_key_rows") == 0).alias("status"))
        for name, df in facts.items()
    ])


def _count(df: DataFrame, alias: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast("long").alias(alias))


def reconcile_counts(src: dict[str, DataFrame], wh: dict[str, DataFrame]) -> DataFrame:
    """Six source-to-warehouse row counts; rooms count current versions only."""
    pairs = [
        ("dim_guest", src["guests"], wh["dim_guest"]),
        ("dim_hotel", src["hotels"], wh["dim_hotel"]),
        ("dim_facility", src["hotel_services"], wh["dim_facility"]),
        ("dim_room", src["rooms"], wh["dim_room"].where(F.col("current_flag") == "Y")),
        ("fact_booking_room", src["booking_details"], wh["fact_booking_room"]),
        ("fact_facility_booking", src["guest_services"], wh["fact_facility_booking"]),
    ]
    return _union([
        _count(s, "source_rows").crossJoin(_count(w, "warehouse_rows")).select(
            F.lit(name).alias("check_name"), "source_rows", "warehouse_rows",
            status(F.col("source_rows") == F.col("warehouse_rows")).alias("status"))
        for name, s, w in pairs
    ])


def _total(df: DataFrame, value: Column, alias: str) -> DataFrame:
    return df.agg(F.coalesce(F.sum(value), F.lit(0)).cast("decimal(38,2)").alias(alias))


def _compare(source: DataFrame, warehouse: DataFrame) -> DataFrame:
    return source.crossJoin(warehouse).select(
        "source_total", "warehouse_total",
        (F.col("source_total") - F.col("warehouse_total")).cast("decimal(38,2)").alias("difference"),
    ).withColumn("status", status(F.col("difference") == 0))


def source_room_revenue(details: DataFrame, rooms: DataFrame) -> DataFrame:
    priced = details.select("room_id", "duration_days").join(rooms.select("room_id", "price"), "room_id")
    return _total(priced, F.col("duration_days") * F.col("price"), "source_total")


def reconcile_room_revenue(details: DataFrame, rooms: DataFrame, fact: DataFrame) -> DataFrame:
    """Source nights x current room price against the room fact's total."""
    return _compare(source_room_revenue(details, rooms),
                    _total(fact, F.col("calculated_booking_amount"), "warehouse_total"))


def reconcile_facility_revenue(uses: DataFrame, fact: DataFrame) -> DataFrame:
    """Source service-use amounts against the facility fact's total."""
    return _compare(_total(uses, F.col("total_amount"), "source_total"),
                    _total(fact, F.col("facility_total_amount"), "warehouse_total"))


def etl_verification(src: dict[str, DataFrame], wh: dict[str, DataFrame]) -> DataFrame:
    """Ten post-load checks: six row counts, two null-key counts and two
    revenue totals, each with both values and OK or FAIL."""
    counts = reconcile_counts(src, wh).select(
        "check_name", F.col("source_rows").cast("decimal(38,2)").alias("source_value"),
        F.col("warehouse_rows").cast("decimal(38,2)").alias("warehouse_value"))
    nulls = _union([
        null_key_rows(wh[name], name).select(
            F.lit(f"{name}_null_keys").alias("check_name"), F.lit(0).cast("decimal(38,2)").alias("source_value"),
            F.col("null_key_rows").cast("decimal(38,2)").alias("warehouse_value"))
        for name in ("fact_booking_room", "fact_facility_booking")
    ])
    room = reconcile_room_revenue(src["booking_details"], src["rooms"], wh["fact_booking_room"]).select(
        F.lit("room_revenue").alias("check_name"), F.col("source_total").alias("source_value"),
        F.col("warehouse_total").alias("warehouse_value"))
    facility = reconcile_facility_revenue(src["guest_services"], wh["fact_facility_booking"]).select(
        F.lit("facility_revenue").alias("check_name"), F.col("source_total").alias("source_value"),
        F.col("warehouse_total").alias("warehouse_value"))
    out = _union([counts, nulls, room, facility])
    return out.withColumn("status", status(F.col("source_value") == F.col("warehouse_value")))


SPOT_KEYS = {
    "dim_guest": ("guest_key",),
    "dim_room": ("room_key",),
    "fact_booking_room": FACT_KEYS["fact_booking_room"],
    "fact_facility_booking": FACT_KEYS["fact_facility_booking"],
}


def spot_sample(df: DataFrame, table: str, n: int = 5) -> DataFrame:
    """The ``n`` rows with the smallest key, in key order: a repeatable sample.
    The limit is the feature; Spark keeps a top-n per task, not a full sort."""
    return df.orderBy(*SPOT_KEYS[table]).limit(n)


def email_collisions(guests: DataFrame) -> DataFrame:
    """Addresses shared by different guests once trimmed and lower-cased."""
    norm = guests.where(F.col("email").isNotNull()).select(
        F.lower(F.trim(F.col("email"))).alias("email_normalised"), "guest_id").distinct()
    return (
        norm.groupBy("email_normalised")
        .agg(F.count(F.lit(1)).cast("long").alias("guests"), F.sort_array(F.collect_list("guest_id")).alias("guest_ids"))
        .where(F.col("guests") >= 2)
    )


# -- quarantine -------------------------------------------------------------------

def flag_rejections(tables: dict[str, DataFrame], domain_tables: tuple[str, ...] | None = None,
                    parents: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """Each table with ``rules``: the names of every declared rule its row
    breaks (empty when clean). References are checked against the parent
    table as delivered, rejected parents included; ``parents`` holds the parent
    tables if only a part of the rows is checked."""
    out, known = {}, parents or tables
    domains = [(t, c, test) for t, c, test in domain_rules() if domain_tables is None or t in domain_tables]
    for table, df in tables.items():
        tests = [(name, test) for name, test in column_rules(table, [f.name for f in SOURCE_SCHEMAS[table].fields])]
        tests += [(f"domain:{c}", test) for t, c, test in domains if t == table]
        flagged = df
        for i, (child, cc, parent, pc) in enumerate(r for r in SOURCE_REFERENCES if r[0] == table and r[2] in known):
            found = f"_found{i}"
            present = known[parent].select(F.col(pc).alias(cc)).distinct().withColumn(found, F.lit(True))
            flagged = flagged.join(present, cc, "left")
            tests.append((f"foreign_key:{cc}", F.col(cc).isNotNull() & F.col(found).isNull()))
        rules = F.filter(F.array(*[F.when(test, F.lit(name)) for name, test in tests]), lambda x: x.isNotNull())
        out[table] = flagged.select(*df.columns, rules.alias("rules"))
    return out


def quarantine_counts(flagged: dict[str, DataFrame]) -> DataFrame:
    """Rejected rows per table and rule; a row breaking two rules counts under both."""
    return _union([
        df.select(F.lit(t).alias("source_table"), F.explode("rules").alias("rule"))
        .groupBy("source_table", "rule").agg(F.count(F.lit(1)).cast("long").alias("rows"))
        for t, df in flagged.items()
    ])
