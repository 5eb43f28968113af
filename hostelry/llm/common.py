"""Helpers shared by the corpus operators: batches of texts, groups of rows and written tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hostelry.session import checkpoint_root

#: Characters of text that one call of a text function gets, so that its arrays stay small.
SLICE_CHARS = 4_000_000


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The table ``name`` stored as Parquet under ``base_dir``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def materialize(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read from there.

    What is read back has no lineage, and a join on it has a plain exchange on
    this side, which adaptive execution can split where one key is very common.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def slices(batch: pa.RecordBatch, texts: pa.Array, limit: int = SLICE_CHARS) -> Iterator[tuple[pa.RecordBatch, list]]:
    """``batch`` in pieces of about ``limit`` characters, each with its texts (null as '')."""
    start, held, size = 0, [], 0
    for i in range(len(texts)):
        text = texts[i].as_py() or ""
        if held and size + len(text) > limit:
            yield batch.slice(start, len(held)), held
            start, held, size = i, [], 0
        held.append(text)
        size += len(text)
    if held:
        yield batch.slice(start, len(held)), held


def map_texts(df: DataFrame, fn: Callable[[list[str]], Sequence], schema: str, keep: Sequence[str],
              text: str = "text") -> DataFrame:
    """The columns ``keep`` of ``df`` and those of ``schema``, which ``fn`` makes from the texts.

    ``fn`` gets a list of texts and returns one Arrow array (or list) for each
    field of ``schema``.  A null text is given as an empty one.  Other columns
    of ``df`` are not read, whatever their names.
    """
    made = T.StructType.fromDDL(schema)
    source = df.select(*[F.col(f"`{c}`") for c in keep], F.col(f"`{text}`").cast("string").alias("_text"))
    out = T.StructType([*source.schema.fields[:-1], *made.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        kinds = [to_arrow_type(f.dataType) for f in made.fields]
        for batch in batches:
            for part, texts in slices(batch, batch.column(batch.num_columns - 1)):
                new = [x if isinstance(x, pa.Array) else pa.array(x, k) for x, k in zip(fn(texts), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *new], names=out.names)

    return source.mapInArrow(run, out)


def map_groups(df: DataFrame, key: str, fn: Callable[[dict], list[tuple]], schema: str) -> DataFrame:
    """The rows that ``fn`` makes from each group of rows with an equal ``key`` (a string).

    ``fn`` gets a group as a dict of column lists.  Groups must be small: one is
    held in memory at a time.  Rows are dealt out and sorted by key, so that a
    task reads its groups one after another.
    """
    made = T.StructType.fromDDL(schema)
    names = df.columns
    at = names.index(key)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        kinds = [to_arrow_type(f.dataType) for f in made.fields]

        def table(rows: list[tuple]) -> pa.RecordBatch:
            cols = list(zip(*rows, strict=True)) if rows else [[] for _ in kinds]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(cols, kinds, strict=True)], names=made.names)

        current, parts, out = None, [], []

        def close() -> None:
            whole = pa.Table.from_batches(parts)
            out.extend(fn({n: whole.column(n) for n in names}))

        for batch in batches:
            keys, start = batch.column(at).to_pylist(), 0
            for i, k in enumerate(keys):
                if k != current:
                    if i > start:
                        parts.append(batch.slice(start, i - start))
                    if parts:
                        close()
                    current, parts, start = k, [], i
            parts.append(batch.slice(start))
            if len(out) > 10_000:
                yield table(out)
                out.clear()
        if parts:
            close()
        yield table(out)

    return df.repartition(F.col(key)).sortWithinPartitions(key).mapInArrow(run, made)


def keep_once(df: DataFrame) -> DataFrame:
    """``df`` held on the executors, replicated, for the jobs that read it more than once."""
    return df.persist(StorageLevel.DISK_ONLY_2)
