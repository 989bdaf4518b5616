"""Run multi-step jobs, keeping only the final result on disk."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickloom.storage import scratch_folder, short_lived_scratch

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def run_staged(spark: SparkSession, job: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of `job` in shared scratch space and clean up intermediate data.

    Each step writes a table that survives executor loss, so its shuffle files can be deleted as soon
    as the write completes. Intermediate tables are deleted once the final result is written.
    """
    path = f"{scratch_folder(spark, 'result')}/data"
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, True)
    try:
        with short_lived_scratch():
            result = job()
            result.write.parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_setting)
    return spark.read.schema(result.schema).parquet(path)
