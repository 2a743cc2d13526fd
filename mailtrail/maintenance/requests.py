"""Synthetic request table for running the reports when real request data is unavailable."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, get, lit, rand, rint

from mailtrail.folders import StoragePath
from mailtrail.functions.times import SECOND, add_micros
from mailtrail.schema import TABLE_SCHEMAS

# Each small region gets `_SMALL_SHARE` of the requests; the home region gets the rest.
_SMALL_REGIONS = ["LATAM", "APAC", "EU"]
_SMALL_SHARE = 0.05
_HOME_REGION = "NA"

_MAX_LEAD_SECONDS = 4


def stand_in_requests(log: DataFrame, seed: int = 0) -> DataFrame:
    """Generate one request per event, in a random region and 0 to 4 seconds before the event."""
    # Spark adds the partition index to the seed, so the two seeds must be far apart.
    randomized = log.withColumns({"_lead": rand(seed), "_region": rand(seed + 2**40)})
    lead_micros = rint(col("_lead") * _MAX_LEAD_SECONDS).cast("long") * SECOND
    small_region = get(lit(_SMALL_REGIONS), (col("_region") / _SMALL_SHARE).cast("int"))
    return randomized.select(
        "message_id",
        col("mail_to").alias("recipient"),
        add_micros("completion_time", -lead_micros).alias("request_time"),
        coalesce(small_region, lit(_HOME_REGION)).alias("region"),
    )


def create_requests_table(log: DataFrame, path: str, seed: int = 0) -> DataFrame:
    """Return the Parquet request table at `path`, creating it with synthetic data if missing.

    Checks for committed files because Spark's 'ignore' save mode would treat an empty directory
    left by a failed run as an existing table.
    """
    spark = log.sparkSession
    if not StoragePath(spark, path).holds_data():
        stand_in_requests(log, seed).write.mode("append").parquet(path)
    return spark.read.schema(TABLE_SCHEMAS["mail_requests"]).parquet(path)
