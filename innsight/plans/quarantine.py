"""Storage of checked source rows, split into clean and rejected ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from innsight.operators import quality
from innsight.plans import loads


def write_quarantine(spark, flagged: dict[str, DataFrame], out: str) -> DataFrame:
    """Writes each table's clean and rejected rows (with every broken rule)
    under ``out`` and returns rejected rows per table and rule."""
    def write(table: str, df: DataFrame) -> DataFrame:
        outcome = F.when(F.size("rules") == 0, F.lit("clean")).otherwise(F.lit("rejected"))
        df.withColumn("outcome", outcome).write.mode("overwrite").partitionBy("outcome").parquet(f"{out}/{table}")
        schema = T.StructType(df.schema.fields + [T.StructField("outcome", T.StringType())])
        return spark.read.schema(schema).parquet(f"{out}/{table}").where(F.col("outcome") == "rejected")

    written = loads.concurrently({t: (lambda t=t, df=df: write(t, df)) for t, df in flagged.items()})
    return quality.quarantine_counts(written)
