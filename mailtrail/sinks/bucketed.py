"""A static lookup table, bucketed by its join key so that joins don't shuffle it."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame

from mailtrail.folders import StoragePath

_LAYOUT_FILE = "buckets.json"


def get_or_create_bucketed_table(df: DataFrame, root: str, join_key: str) -> DataFrame:
    """Return the bucketed table at `root`, creating it from `df` if it doesn't exist.

    Spark reads bucketing metadata only from its catalog. The files are registered as an external
    table just long enough to write or open them, so no persistent metastore is required.
    """
    spark = df.sparkSession
    root_path = StoragePath(spark, root)
    table_name = f"mailtrail_{uuid.uuid4().hex}"
    if not (root_path / _LAYOUT_FILE).exists():
        folder = root_path.new_folder("rows")
        num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        writer = df.repartition(num_buckets, join_key).write.bucketBy(
            num_buckets, join_key
        )
        writer.saveAsTable(table_name, "parquet", path=folder.full_uri)
        (root_path / _LAYOUT_FILE).write_text(
            json.dumps({"folder": folder.name, "buckets": num_buckets})
        )
    else:
        layout = json.loads((root_path / _LAYOUT_FILE).read_text())
        spark.sql(
            f"CREATE TABLE {table_name} ({df.schema.toDDL()}) USING parquet "
            f"CLUSTERED BY ({join_key}) INTO {layout['buckets']} BUCKETS LOCATION {{path}}",
            path=(root_path / layout["folder"]).full_uri,
        )
    table = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return table
