import datetime as dt

from pyspark.sql import functions as F

from innsight.operators.calendar import dim_date
from innsight.operators.keys import number_rows, surrogate_keys


def test_calendar_week_day_and_names(spark):
    rows = {r["full_date"]: r for r in dim_date(spark, dt.date(2021, 1, 1), dt.date(2021, 5, 31)).collect()}
    jan1, jan3 = rows[dt.date(2021, 1, 1)], rows[dt.date(2021, 1, 3)]
    assert jan1["week_of_year"] == 1 and jan1["date_key"] == 20210101
    assert jan3["day_of_week"] == 1 and jan3["is_weekend"] == "Y" and jan3["day_name"] == "Sunday   "
    assert rows[dt.date(2021, 5, 5)]["month_name"] == "May      "
    assert rows[dt.date(2021, 2, 10)]["last_day_of_month"] == dt.date(2021, 2, 28)
    assert len(rows) == 151


def test_calendar_empty_when_start_after_end(spark):
    assert dim_date(spark, dt.date(2021, 2, 1), dt.date(2021, 1, 1)).count() == 0


def test_festivals_and_holidays(spark):
    rows = {r["full_date"]: r for r in dim_date(spark, dt.date(2020, 1, 1), dt.date(2020, 12, 31)).collect()}
    mlk, xmas, plain = rows[dt.date(2020, 1, 15)], rows[dt.date(2020, 12, 25)], rows[dt.date(2020, 3, 3)]
    assert mlk["festival_event"] == "Martin Luther King Jr. Day (US)" and mlk["is_holiday"] == "N"
    assert xmas["festival_event"] == "Christmas Day" and xmas["is_holiday"] == "Y"
    assert plain["festival_event"] is None and plain["is_holiday"] == "N"
    assert sum(r["is_holiday"] == "Y" for r in rows.values()) == 16
    assert sum(r["festival_event"] is not None for r in rows.values()) == 21


def test_surrogate_keys_dense_and_partition_independent(spark):
    ids = [5, 3, 3, 99, 7, None, 1000000, 42, 5]
    df = spark.createDataFrame([(i,) for i in ids], "k long")
    expected = {v: i + 1 for i, v in enumerate(sorted({i for i in ids if i is not None}))}
    for parts in (1, 8):
        got = {r["natural_id"]: r["surrogate_key"] for r in surrogate_keys(df.repartition(parts), "k").collect()}
        assert got == expected
    shifted = {r["natural_id"]: r["surrogate_key"] for r in surrogate_keys(df, "k", start=11).collect()}
    assert shifted == {k: v + 10 for k, v in expected.items()}


def test_number_rows_matches_row_number_with_hot_group(spark):
    # one group holds most rows, as a house account would
    rows = [("hot", i) for i in range(3000)] + [("cold", i * 7) for i in range(50)]
    df = spark.createDataFrame(rows, "g string, v long")
    got = number_rows(df, "v", "n", 0, partition_by=("g",), buckets=16).collect()
    by_group: dict[str, list] = {}
    for r in got:
        by_group.setdefault(r["g"], []).append((r["v"], r["n"]))
    for g, pairs in by_group.items():
        pairs.sort()
        assert [n for _, n in pairs] == list(range(len(pairs))), g


def test_number_rows_global_ties_broken(spark):
    df = spark.createDataFrame([(1.0, 3), (1.0, 1), (0.5, 9), (2.0, 2)], "x double, id long")
    got = sorted((r["n"], r["id"]) for r in number_rows(df, "x", "n", 1, tie_break=("id",), buckets=3).collect())
    assert [i for _, i in got] == [9, 1, 3, 2]


def test_keys_do_not_depend_on_shuffle_partitions(spark):
    values = spark.range(0, 5000, 3).select((F.col("id") * 7919 % 10007).alias("id"))
    before, found = spark.conf.get("spark.sql.shuffle.partitions"), []
    try:
        for partitions in ("8", "1000"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            found.append(sorted(map(tuple, surrogate_keys(values, "id").collect())))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found[0] == found[1] == [(v, k) for k, v in enumerate(sorted({i * 7919 % 10007 for i in range(0, 5000, 3)}), 1)]
