"""Session construction and the shared work folder.

Jobs that write tables (exports, graph rebuilds, stream state) put their
output under the cluster's shared checkpoint folder, read from the
``spark.checkpoint.dir`` setting.  Only a local session without that
setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Tables of at most so many short rows are sent to every task of a join.
SENT_ROWS = 500_000


def local_session(cores: str = "*", shuffle_partitions: int = 8, app: str = "hostelry") -> SparkSession:
    """A local session with the settings the jobs are written for."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Uses ``spark.checkpoint.dir`` (or the context's checkpoint folder).  When
    neither is set, a local session gets a fresh temporary folder; a cluster
    session raises, since a machine-local folder would not be shared.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="hostelry-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def saved(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read from there: without lineage, and the same on each use."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def sent_if_small(df: DataFrame) -> DataFrame:
    """``df`` saved for a join: if it is small every task gets a copy, and the rows it is joined to stay in place."""
    kept = saved(df)
    return F.broadcast(kept) if kept.count() <= SENT_ROWS else kept


def work_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared checkpoint folder for one run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
