"""Reading the operational extracts.

Each source table is one Parquet dataset holding every extract delivered so far;
``extracted_at`` tells which extract delivered a row. :func:`snapshot` turns
that history into the state of a table as of a point in time.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.sources.schemas import EXTRACT_TABLES, SOURCE_KEYS, SOURCE_SCHEMAS, STAFF_TABLES

Timestamp = dt.datetime | str


def as_timestamp(value: Timestamp | Column) -> Column:
    """A ``timestamp_ntz`` literal from a datetime, an ISO text or a column."""
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    if isinstance(value, dt.datetime):
        value = value.isoformat(sep=" ")
    return F.lit(str(value)).cast("timestamp_ntz")


def source_scan(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Reads one source table from ``root`` with its declared column types.

    The casting projection is pushed into the scan, so column pruning and
    filter pushdown still reach the Parquet reader.
    """
    schema = SOURCE_SCHEMAS[table]
    df = spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def snapshot(
    df: DataFrame,
    keys: tuple[str, ...] | list[str],
    as_of: Timestamp | Column | None,
    columns: tuple[str, ...] | None = None,
) -> DataFrame:
    """State of a delivered table as of ``as_of``: one row per key.

    Rows delivered after ``as_of`` are ignored; of the rest each key keeps the
    row of its latest extract, so identical repeated deliveries collapse to one
    row and later versions replace earlier ones. Values are returned as
    delivered. ``columns`` restricts the result (keys and ``extracted_at``
    always kept) so the scan reads only what the caller needs. The
    reduction is a grouped ``max`` over a struct led by
    ``extracted_at``: it combines map-side, so a key delivered very many times
    never gathers its rows into one task, and two different rows of one key in
    the same extract resolve the same way on every run.
    """
    if columns is not None:
        wanted = list(dict.fromkeys([*keys, *columns, "extracted_at"]))
        df = df.select(*[c for c in df.columns if c in wanted])
    if "extracted_at" not in df.columns:
        return df.dropDuplicates()
    rows = df if as_of is None else df.where(F.col("extracted_at") <= as_of_column(as_of))
    others = [c for c in df.columns if c not in keys and c != "extracted_at"]
    latest = rows.groupBy(*keys).agg(F.max(F.struct("extracted_at", *others)).alias("_v"))
    return latest.select(*[F.col(k) if k in keys else F.col(f"_v.{k}").alias(k) for k in df.columns])


def as_of_column(value: Timestamp | Column) -> Column:
    return as_timestamp(value)


def source_snapshot(
    spark: SparkSession, root: str, table: str, as_of: Timestamp | None, columns: tuple[str, ...] | None = None
) -> DataFrame:
    """A source table as of ``as_of``; staff tables are returned as delivered."""
    df = source_scan(spark, root, table)
    if table in STAFF_TABLES:
        return df
    return snapshot(df, SOURCE_KEYS[table], as_of, columns)


def extract_times(spark: SparkSession, root: str, tables: tuple[str, ...] = EXTRACT_TABLES) -> list[dt.datetime]:
    """Distinct extract times found in the delivered tables, ascending.

    One row per extract reaches the driver, so the list is as long as the
    number of deliveries, never the number of rows.
    """
    parts = [source_scan(spark, root, t).select("extracted_at").distinct() for t in tables]
    times = reduce(DataFrame.unionByName, parts).distinct().where(F.col("extracted_at").isNotNull())
    return sorted(r[0] for r in times.collect())
