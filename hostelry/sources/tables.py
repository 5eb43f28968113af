"""The stored hotel tables, one Parquet dataset per table under a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

REGISTRATIONS = "guest_registrations"
ROOMS = "hotel_rooms"
UPLOADS = "inbound_files"
CATEGORIES = "room_categories"
SERVICES = "service_names"
PHRASES = "search_phrases"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path that Spark reads is a folder of part files; a missing one raises."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(place).isDirectory()


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one stored table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(base_dir, name))
