"""Dense, gap-free row numbers over a total order, without a single-task window.

``row_number()`` over an unpartitioned window sends every row to one task.
Here the rows are range-partitioned on the order, sorted inside each
partition, and numbered locally; a per-partition count (one row per
partition, so its size is bounded by the partition count, not the data)
gives each partition its starting offset.

Range bounds are sampled, and a shuffle may deliver rows in any order, so
two evaluations could partition the rows differently.  The locally numbered
rows are therefore checkpointed once (to the shared checkpoint folder) and
both the counts and the final numbers are read from that one copy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hostelry.session import checkpoint_root

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the in-partition row index in the low 33 bits


def with_row_number(df: DataFrame, order: Sequence[Column], name: str = "row_number", start: int = 1,
                    partitions: int | None = None) -> DataFrame:
    """Add ``name`` = start, start + 1, ... following ``order``, which must be a total order."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Range partitioning samples its input in a separate pass; keep the input until the checkpoint.
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    ranged = kept.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = (
        ranged.withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_mid", _LOCAL_BITS))
        .withColumn("_local", F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
    )
    checkpoint_root(df.sparkSession)
    tagged = tagged.checkpoint(eager=True)
    kept.unpersist()
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    numbered = tagged.join(F.broadcast(offsets), "_part")
    return numbered.withColumn(name, F.col("_offset") + F.col("_local") + F.lit(start)).drop(
        "_mid", "_part", "_local", "_offset")


def with_neighbour(df: DataFrame, order: Sequence[Column], cols: Sequence[str], offset: int = -1,
                   prefix: str = "prev_") -> DataFrame:
    """Add the values of ``cols`` from the row ``offset`` places away in the global ``order``.

    Rows are numbered densely and joined to their neighbour on the row
    number: a join on unique integer keys, so no entity, however many rows
    it has, is gathered into one task (unlike a window partitioned by it).
    """
    numbered = with_row_number(df, order, "_rn")
    other = numbered.select((F.col("_rn") - F.lit(offset)).alias("_rn"), *[F.col(c).alias(prefix + c) for c in cols])
    return numbered.join(other, "_rn", "left")


def change_periods(df: DataFrame, entity: str, order: Sequence[str], value: str, start: str) -> DataFrame:
    """Periods of unchanged ``value`` per ``entity`` in ``order``: entity, start, end (next period's start), value.

    Consecutive rows of an entity with equal values merge; ``end`` is null
    for an entity's last period.
    """
    key = [F.col(entity).asc(), *[F.col(c).asc() for c in order]]
    prev = with_neighbour(df.select(entity, value, *order), key, [entity, value], -1, "prev_")
    starts = prev.where(F.col(f"prev_{entity}").isNull() | (F.col(f"prev_{entity}") != F.col(entity))
                        | (F.col(f"prev_{value}") != F.col(value)))
    starts = starts.select(entity, value, *order)
    nxt = with_neighbour(starts, key, [entity, start], 1, "next_")
    end = F.when(F.col(f"next_{entity}") == F.col(entity), F.col(f"next_{start}"))
    return nxt.select(entity, F.col(start).alias("start"), end.alias("end"), value)
