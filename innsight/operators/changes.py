"""Change capture between extracts, late deliveries and guest addresses."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innsight.operators.keys import number_rows
from innsight.sources.extracts import Timestamp, as_timestamp

BUSINESS_TIME = {"bookings": "payment_date", "booking_details": "checkin_date", "guest_services": "usage_date"}


def source_changes(before: DataFrame, after: DataFrame, table: str, key: str) -> DataFrame:
    """Keys of ``after`` that are new in it or differ from ``before`` in some
    column other than ``extracted_at`` (exact, null-safe), with the names of
    the differing columns in ascending order."""
    cols = sorted(c for c in after.columns if c not in (key, "extracted_at"))
    b = before.select(key, *[F.col(c).alias(f"_b_{c}") for c in cols], F.lit(True).alias("_seen"))
    joined = after.join(b, key, "left")
    diffs = F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_b_{c}")), F.lit(c)) for c in cols])
    changed = F.filter(diffs, lambda x: x.isNotNull())
    out = joined.select(
        F.lit(table).alias("source_table"),
        F.col(key).cast("long").alias("natural_id"),
        F.when(F.col("_seen").isNull(), F.lit("new")).otherwise(F.lit("changed")).alias("change_kind"),
        F.when(F.col("_seen").isNull(), F.array().cast("array<string>")).otherwise(changed).alias("changed_columns"),
    )
    return out.where((F.col("change_kind") == "new") | (F.size("changed_columns") > 0))


def late_arrivals(table: str, rows: DataFrame, keys: tuple[str, ...], cut: Timestamp, first_extract: Timestamp) -> DataFrame:
    """Distinct rows delivered after ``first_extract`` whose business time is
    before ``cut`` and whose key the first extract did not already deliver,
    counted per calendar year of the business time."""
    when = BUSINESS_TIME[table]
    first = as_timestamp(first_extract)
    delivered_first = rows.where(F.col("extracted_at") <= first).select(*keys).distinct()
    late = rows.where((F.col("extracted_at") > first) & (F.col(when) < as_timestamp(cut))).dropDuplicates()
    late = late.join(delivered_first, list(keys), "left_anti")
    return late.groupBy(F.year(when).alias("business_year")).agg(F.count(F.lit(1)).cast("long").alias("late_rows")).select(
        F.lit(table).alias("source_table"), "business_year", "late_rows")


def email_local_part(first: Column, last: Column) -> Column:
    """``first.last`` in lower case, spaces turned into dots."""
    name = F.concat(F.coalesce(first, F.lit("")), F.lit("."), F.coalesce(last, F.lit("")))
    return F.lower(F.regexp_replace(name, " ", "."))


def unique_emails(guests: DataFrame, domain: str = "guests.example") -> DataFrame:
    """A unique address per guest built from the name: the first holder (by
    guest id) of a name gets ``first.last@domain``, later ones
    ``first.last1@domain``, ``first.last2@...``, the smallest number still free.

    A number is taken if it spells another guest's name, as ``ann.lee1`` does
    for a guest called Lee1, or the numbered address of a guest with a smaller
    id, as the second Lee1 has with ``ann.lee11``. Such clashes need names that
    differ only in final digits. Each round settles the first one of every group
    of such names, as it can move the later ones; so there are as many rounds as
    clashes in one group. Numbering uses bucketed offsets, so one very common
    name is spread over many tasks."""
    base = guests.select("guest_id", email_local_part(F.col("first_name"), F.col("last_name")).alias("_local"))
    numbered = number_rows(base, "guest_id", "_n", 0, partition_by=("_local",)).checkpoint()
    names = numbered.select("_local").distinct()
    digits = F.length(F.regexp_extract("_local", r"([0-9]{1,9})$", 1))
    spelled = names.where(digits > 0).select(F.col("_local").alias("_name"), F.explode(F.sequence(F.lit(1), digits)).alias("_k")).select(
        F.expr("left(_name, length(_name) - _k)").alias("_local"), F.expr("right(_name, _k)").alias("_number"), "_name")
    spelled = spelled.where(~F.col("_number").startswith("0")).join(names, "_local", "left_semi").checkpoint()
    taken = spelled.select("_local", F.col("_number").cast("long").alias("_number"))
    alike = spelled.select("_local").unionByName(spelled.select(F.col("_name").alias("_local"))).distinct()
    clashing = numbered.where(F.col("_n") > 0).join(alike, "_local", "left_semi").checkpoint()
    while True:
        placed = _with_free_numbers(clashing, taken).withColumn("_address", F.concat("_local", F.col("_free").cast("string"))).checkpoint()
        first = placed.groupBy("_address").agg(F.min("guest_id").alias("_first"), F.count("*").alias("_holders")).where("_holders > 1")
        lost = placed.join(first, "_address").where("guest_id != _first").groupBy(F.regexp_replace("_local", "[0-9]+$", "")).agg(
            F.min(F.struct("guest_id", "_local", F.col("_free").alias("_number"))).alias("_next")).select("_next._local", "_next._number").checkpoint()
        if lost.isEmpty():
            break
        taken = taken.unionByName(lost)
    suffix = F.when(F.col("_n") == 0, F.lit("")).otherwise(F.col("_free").cast("string"))
    return _with_free_numbers(numbered, taken).select("guest_id", F.concat(F.col("_local"), suffix, F.lit(f"@{domain}")).alias("email"))


def _with_free_numbers(numbered: DataFrame, taken: DataFrame) -> DataFrame:
    """Adds ``_free``: the ``_n``-th number that is not taken for the name."""
    by_name = taken.groupBy("_local").agg(F.array_sort(F.collect_set("_number")).alias("_taken"))
    free = F.aggregate(F.coalesce("_taken", F.array().cast("array<long>")), F.col("_n"), lambda n, t: F.when(t <= n, n + 1).otherwise(n))
    return numbered.join(by_name, "_local", "left").withColumn("_free", free).drop("_taken")


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)
