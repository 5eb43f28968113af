"""Tables that grow or are replaced by one version per micro-batch.

A version is written into ``<folder>/v<batch id>-<attempt>``; Spark's
``_SUCCESS`` marker commits it.  A batch that is replayed after a failure finds
its version already committed and does nothing, so nothing is applied twice.
Nothing is ever deleted or overwritten.

A small result table is replaced: each version is complete, and readers take the
newest.  A collection grows: each version holds the documents of its batch, and
readers merge all versions.  Every ``MERGE_EVERY`` batches a version holds the
whole collection, and readers need none before it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

MERGE_EVERY = 50


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _path(spark, path)
    return fs.exists(p)


def committed(spark: SparkSession, folder: str) -> dict[int, str]:
    """batch id -> path of every committed version under ``folder``."""
    fs, p, jvm = _path(spark, folder)
    if not fs.exists(p):
        return {}
    out = {}
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith("v") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            out[int(name[1:].split("-", 1)[0])] = st.getPath().toString()
    return out


def latest(spark: SparkSession, folder: str, below: int | None = None) -> str | None:
    versions = committed(spark, folder)
    ids = [b for b in versions if below is None or b < below]
    return versions[max(ids)] if ids else None


def new_path(folder: str, batch_id: int) -> str:
    """A folder of its own for an attempt to write a version; readers pass over it until it is committed."""
    return f"{folder}/v{batch_id:012d}-{uuid.uuid4().hex[:8]}"


def write_version(df: DataFrame, folder: str, batch_id: int, options: Mapping[str, str] | None = None) -> str:
    path = new_path(folder, batch_id)
    df.write.options(**(options or {})).parquet(path)
    return path


def write_tables(tables: Mapping[str, DataFrame], folder: str) -> str:
    """Write several tables as one new version under ``folder`` and return its path.

    Readers see none of them before all are complete, and then all at once.
    """
    spark = next(iter(tables.values())).sparkSession
    path = new_path(folder, max(committed(spark, folder), default=-1) + 1)
    for name, df in tables.items():
        df.write.parquet(f"{path}/{name}")
    commit(spark, path)
    return path


def commit(spark: SparkSession, path: str) -> None:
    """Let readers see the version that was written to ``path``."""
    fs, marker, _ = _path(spark, f"{path}/_SUCCESS")
    fs.create(marker).close()


def read_latest(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    path = latest(spark, folder)
    if path is None:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path)


def collected(spark: SparkSession, folder: str, below: int | None = None) -> DataFrame | None:
    """The documents of all batches (before ``below``), not yet merged; None without any."""
    versions = {b: p for b, p in committed(spark, folder).items() if below is None or b < below}
    if not versions:
        return None
    whole = max((b for b in versions if _is_whole(b)), default=min(versions))
    return spark.read.parquet(*[p for b, p in versions.items() if b >= whole])


def _is_whole(batch_id: int) -> bool:
    return batch_id % MERGE_EVERY == MERGE_EVERY - 1


def add_documents(df: DataFrame, folder: str, batch_id: int, merge: Callable[[DataFrame], DataFrame]) -> None:
    """Write the documents of a batch, merged with all before them when it is time for a whole version."""
    if batch_id in committed(df.sparkSession, folder):
        return
    before = collected(df.sparkSession, folder, batch_id) if _is_whole(batch_id) else None
    write_version(merge(df if before is None else before.unionByName(df)), folder, batch_id)
