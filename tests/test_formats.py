from pyspark.sql import functions as F

from innsight.functions.formats import growth_label, signed


def test_growth_labels_round_half_away(spark):
    df = spark.createDataFrame(
        [("100000.00", "100125.00"), ("100.00", "87.70"), ("100.00", "1334.50"), ("0.00", "5.00")],
        "prev string, cur string").select(
        F.col("prev").cast("decimal(23,2)").alias("prev"), F.col("cur").cast("decimal(23,2)").alias("cur"))
    got = [r[0] for r in df.select(growth_label(F.col("cur"), F.col("prev"), 2)).collect()]
    assert got == ["0.13%", "-12.30%", "1234.50%", "N/A"]


def test_signed_labels(spark):
    df = spark.createDataFrame([(12.0,), (-4.04,), (0.04,), (1234.56,), (0.05,)], "x double")
    got = [r[0] for r in df.select(signed(F.col("x"), 1, thousands=True)).collect()]
    assert got == ["+12.0", "-4.0", "+0.0", "+1,234.6", "+0.1"]
