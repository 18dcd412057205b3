"""Intermediate tables in the folder that the whole cluster shares, and batches fit for long texts."""

from pyspark.sql import DataFrame, SparkSession

from innsight.session import scratch_path, shared_folder

TEXTS_PER_BATCH = 2_000


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows written once as Parquet and read from there; for tables too large to checkpoint uncompressed."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def prepare_session(spark: SparkSession) -> None:
    """Names the checkpoint folder, makes Arrow batches small enough for long texts and frees finished shuffles.

    A batch is held several times over, by the executor and by its Python
    worker. A smaller setting of the session stays. Shuffle files go when
    their query ends, or the many steps of a loop would add up on disk.
    """
    shared_folder(spark)
    spark.conf.set("spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= TEXTS_PER_BATCH:
        spark.conf.set(setting, TEXTS_PER_BATCH)
