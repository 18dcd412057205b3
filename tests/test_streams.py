import tempfile

from pyspark.sql import functions as F

from innsight.sources.schemas import EXTRACT_TABLES, SOURCE_SCHEMAS
from innsight.sources.storage import Warehouse
from innsight.streaming.quarantine import QuarantineStream, having_keys
from innsight.plans import loads
from tiny_source import T1, T2, base_rows

from sql_check import normalise


def write_split_source(spark, folder, extracts):
    """Each table as a folder with one file per extract, like deliveries landing over time."""
    rows = base_rows()
    for table in EXTRACT_TABLES:
        for t in extracts:
            part = [r for r in rows[table] if r[-1] == t]
            df = spark.createDataFrame(part, SOURCE_SCHEMAS[table]).coalesce(1)
            df.write.mode("append").parquet(f"{folder}/{table}.parquet")


def table_rows(spark, root, table):
    return normalise([tuple(r) for r in Warehouse(spark, root).table(table).collect()])


def test_stream_quarantine_equals_batch_split(spark, small):
    from innsight.plans import jobs
    from innsight.sources.schemas import EXTRACT_TABLES as SEVEN

    streamed = normalise([tuple(r) for r in jobs.stream_quarantine(spark, small).collect()])
    batch = jobs.source_quarantine(spark, small).where(F.col("source_table").isin(*SEVEN))
    assert streamed == normalise([tuple(r) for r in batch.collect()])


def test_rejected_rows_are_counted_with_every_batch(spark):
    # made-up rows: booking 502 names guest 99, who arrives with the second extract only
    folder, base = tempfile.mkdtemp(prefix="innsight-source-"), tempfile.mkdtemp(prefix="innsight-stream-")
    stream = QuarantineStream(spark, f"{base}/landing", f"{base}/checked")

    def after_delivery(t, guests=()):
        rows = base_rows()
        for table in EXTRACT_TABLES:
            part = [r for r in [*rows[table], *(guests if table == "guests" else ())] if r[-1] == t]
            spark.createDataFrame(part, SOURCE_SCHEMAS[table]).coalesce(1).write.mode("append").parquet(f"{folder}/{table}.parquet")
        stream.run(folder, f"{base}/checkpoint")
        return {(r.source_table, r.rule): r.rows for r in stream.counts().collect()}

    first = {("bookings", "domain:payment_method"): 1, ("bookings", "foreign_key:guest_id"): 1}
    assert after_delivery(T1) == first
    late = (99, "Di", "Ro", None, "4", "C", None, "Ohio", "us", None, T2)
    second = {("bookings", "domain:payment_method"): 1, ("booking_details", "foreign_key:booking_id"): 1, ("guest_services", "foreign_key:service_id"): 1}
    assert after_delivery(T2, [late]) == second
    assert after_delivery(T2, [late]) == second  # the same rows delivered again
    cleared = spark.read.parquet(f"{stream.checks()[1]}/rows/bookings").where("outcome = 'clean'")
    assert 502 in [r.booking_id for r in cleared.collect()]


def test_many_wanted_keys_are_not_broadcast(spark):
    # made-up rows
    rows = spark.createDataFrame([(1, 1, "a"), (1, None, "b"), (2, 1, "c"), (None, None, "d")], "k long, l long, v string")
    wanted = spark.createDataFrame([(1, None), (None, None), (2, 1), (2, 1)], "k long, l long")
    for most, broadcast in ((4, True), (3, False)):
        found = having_keys(rows, wanted, ("k", "l"), most)
        assert sorted(r.v for r in found.collect()) == ["b", "c", "d"]
        assert ("BroadcastHashJoin" in found._jdf.queryExecution().executedPlan().toString()) == broadcast
