"""Dense, repeatable numbering without a single-task window.

A global ``row_number`` gathers every row into one task, and
``monotonically_increasing_id`` changes with partitioning. Here rows are cut
into ordered buckets by quantiles of the ordering column (a handful of bounds
reach the driver), each bucket is numbered by its own window, and the bucket's
offset is the running total of the smaller buckets' sizes. The result equals a
global ``row_number`` and does not depend on partitioning or row order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from innsight.session import shared_folder

BUCKETS = 256
QUANTILE_ACCURACY = 10000


def _bounds(df: DataFrame, order_col: str, buckets: int) -> list:
    """Approximate quantiles of ``order_col``: ``buckets - 1`` cut points."""
    if buckets <= 1:
        return []
    probs = [i / buckets for i in range(1, buckets)]
    row = df.agg(F.percentile_approx(order_col, probs, QUANTILE_ACCURACY).alias("q")).first()
    return sorted(set(row["q"] or []))


def _bucket(order_col: str, bounds: list) -> Column:
    """Index of the first bound not below the value; ties share a bucket."""
    def search(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        middle = (low + high) // 2
        return F.when(F.col(order_col) <= F.lit(bounds[middle]), search(low, middle)).otherwise(search(middle + 1, high))

    return search(0, len(bounds))


def number_rows(
    df: DataFrame,
    order_col: str,
    out_col: str,
    start: int | Column = 1,
    partition_by: tuple[str, ...] = (),
    tie_break: tuple[str, ...] = (),
    buckets: int = BUCKETS,
    weight: str | None = None,
) -> DataFrame:
    """Adds ``out_col``: ``start`` plus the row's position (from 0) in ascending
    ``order_col`` (then ``tie_break``) order within ``partition_by``.

    ``order_col`` must be numeric and not null. ``start`` may be a column of a
    one-row frame already joined in, or an integer. A group holding most rows
    is split over all buckets, so no task receives more than about
    ``1 / buckets`` of the data. With ``weight``, a row counts as so many rows:
    values that repeat can be grouped first and still take up their places.
    """
    shared_folder(df.sparkSession)
    df = df.checkpoint()  # read for the bounds, the sizes and the rows
    bounds = _bounds(df, order_col, buckets)
    keyed = df.withColumn("_bucket", _bucket(order_col, bounds))
    part = list(partition_by)
    sizes = keyed.groupBy(*part, "_bucket").agg((F.sum(weight) if weight else F.count(F.lit(1))).alias("_n"))
    before = Window.partitionBy(*part).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*part, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(*part, "_bucket").orderBy(order_col, *tie_break)
    start_col = start if isinstance(start, Column) else F.lit(start)
    earlier = within.rowsBetween(Window.unboundedPreceding, -1)
    place = F.coalesce(F.sum(weight).over(earlier), F.lit(0)) if weight else F.row_number().over(within) - 1
    numbered = keyed.withColumn("_pos", place).join(offsets, [*part, "_bucket"])
    return numbered.withColumn(out_col, (start_col + F.col("_offset") + F.col("_pos")).cast("long")).drop(
        "_bucket", "_pos", "_offset"
    )


def surrogate_keys(df: DataFrame, key: str, start: int | Column = 1, out_col: str = "surrogate_key") -> DataFrame:
    """Numbers the distinct non-null values of ``key`` from ``start`` in
    ascending order, without gaps: ``(natural_id, surrogate_key)``.

    Repeated values count once; a larger start shifts every key by the same
    amount. The distinct step combines map-side, so a value repeated in a
    third of the rows costs one row per task before the shuffle.
    """
    ids = df.select(F.col(key).alias("natural_id")).where(F.col("natural_id").isNotNull()).distinct()
    return number_rows(ids, "natural_id", out_col, start).select("natural_id", out_col)


def next_key_start(dim: DataFrame, key_col: str) -> int:
    """Largest existing key plus 1 (1 for an empty dimension): one value."""
    top = dim.agg(F.max(key_col).alias("m")).first()["m"]
    return 1 if top is None else int(top) + 1


def assign_keys(rows: DataFrame, natural_key: str, key_col: str, start: int | Column = 1) -> DataFrame:
    """Gives each row of ``rows`` (one per natural key) the dense key of its
    natural key, from ``start`` in ascending natural-key order."""
    return number_rows(rows.where(F.col(natural_key).isNotNull()), natural_key, key_col, start)
