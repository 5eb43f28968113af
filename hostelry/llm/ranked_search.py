"""The best documents for each of many queries, with one pass over the documents.

The search runs the other way round: the queries' terms form the index, which every
executor gets, and the documents stream past it.  Each task keeps the best documents it
has seen for each query in a heap of bounded size; the heaps are then merged.  Terms are
weighted by their rarity and by how often they occur in a document for its length.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hostelry.llm.common import materialize, read_table

TOP = 20
#: Characters of queries that are searched for at once.  More queries take several passes, so the index stays small.
PASS_CHARS = 8_000_000
#: Heaps are first merged in so many groups for each query, since each task of the search returns one.
MERGE_GROUPS = 64
#: In units of a thousandth: how soon repeats of a term stop counting, and the share of the document's length in that.
SATURATION, LENGTH_PERCENT = 12, 25

#: Letters A-Z in lower case; all ASCII characters but letters and digits as blanks.
_TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def terms(text: str | None) -> list[bytes]:
    """The terms of a text: runs of ASCII letters and digits and of all other characters beyond ASCII, in UTF-8."""
    return (text or "").encode("utf-8", "replace").translate(_TERM_BYTES).split()


class QueryIndex:
    """The terms of some queries, each with the queries that hold it and how often."""

    def __init__(self, queries: list[tuple[int | None, list[str]]]) -> None:
        self.ids = [i for i, _ in queries]
        held = [Counter(t for text in texts for t in terms(text)) for _, texts in queries]
        self.number = {t: i for i, t in enumerate(sorted({t for h in held for t in h}))}
        entries = sorted((self.number[t], q, n) for q, h in enumerate(held) for t, n in h.items())
        self.term, self.query, self.repeats = np.array(entries, np.int64).reshape(-1, 3).T
        self.size = np.bincount(self.term, minlength=len(self.number))
        self.first = np.cumsum(self.size) - self.size
        self.weight = np.zeros(len(self.number), np.int64)

    def found(self, text: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of the index's terms in a text, and how often each occurs there."""
        counted = [(self.number[t], n) for t, n in Counter(text).items() if t in self.number]
        numbers, times = np.array(counted, np.int64).reshape(-1, 2).T
        return numbers, times

    def weigh(self, documents: int, holding: dict[int, int]) -> None:
        """Weigh each term by the share of the documents that hold it."""
        for t in range(len(self.number)):
            self.weight[t] = math.floor(1000 * math.log((2 * documents + 2) / (2 * holding.get(t, 0) + 1)))

    def scores(self, text: list[bytes], documents: int, length: int) -> np.ndarray:
        """The score of a document for each query; ``length`` is that of all documents together."""
        t, times = self.found(text)
        damp = 100 - LENGTH_PERCENT + LENGTH_PERCENT * len(text) * documents // length
        value = self.weight[t] * (1_000_000_000 * times // (1000 * times + SATURATION * damp))
        size = self.size[t]
        entry = np.repeat(self.first[t] - np.cumsum(size) + size, size) + np.arange(size.sum())
        # Sums of whole numbers below 2**53 are exact in doubles.
        return np.bincount(self.query[entry], np.repeat(value, size) * self.repeats[entry], len(self.ids)).astype(np.int64)


def _statistics(batches: Iterator[pa.RecordBatch], index: Broadcast) -> Iterator[pa.RecordBatch]:
    """Of the documents of a task: how many hold each of the index's terms; at -1 those with any term, at -2 all their terms."""
    found, held, length = np.zeros(len(index.value.number), np.int64), 0, 0
    for batch in batches:
        for text in batch.column(0):
            if words := terms(text.as_py()):
                held, length = held + 1, length + len(words)
                found[index.value.found(words)[0]] += 1
    known = np.flatnonzero(found)
    yield pa.RecordBatch.from_arrays([pa.array([-1, -2, *known.tolist()], pa.int64()), pa.array([held, length, *found[known].tolist()], pa.int64())],
                                     names=["term", "n"])


def _best(batches: Iterator[pa.RecordBatch], index: Broadcast, documents: int, length: int, top: int) -> Iterator[pa.RecordBatch]:
    """The best documents of a task for each query, as (query, doc_id, score)."""
    heaps: list[list[tuple[int, float | int]]] = [[] for _ in index.value.ids]
    least = np.ones(len(heaps), np.int64)  # what a document must score to enter a heap
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            if not (words := terms(text.as_py())):
                continue
            scores = index.value.scores(words, documents, length)
            for q in np.flatnonzero(scores >= least).tolist():
                entry = (int(scores[q]), -math.inf if doc_id is None else -doc_id)
                if len(heaps[q]) < top:
                    heapq.heappush(heaps[q], entry)
                else:
                    heapq.heappushpop(heaps[q], entry)
                if len(heaps[q]) == top:
                    least[q] = heaps[q][0][0]
    rows = [(q, None if d == -math.inf else -d, s) for q, heap in enumerate(heaps) for s, d in heap]
    columns = zip(*rows, strict=True) if rows else ([], [], [])
    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["query", "doc_id", "score"])


def _ranked(found: DataFrame, top: int, *group: str) -> DataFrame:
    """The ``top`` best rows of each group, with their rank."""
    order = Window.partitionBy(*group).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def best_documents(docs: DataFrame, queries: DataFrame, top: int = TOP, doc_id: str = "doc_id", text: str = "text",
                   item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """item_id, rank, doc_id and score of the ``top`` documents that score highest for each query, if above 0.

    Equal scores rank by ascending doc_id, a null one last.  Null texts and texts without terms count nowhere.  Queries
    that share an id are one query with the terms of their different texts.  Repeated documents are each ranked.
    A query without terms, or whose terms no document has, gives no rows.  Other columns are not read.
    """
    spark = docs.sparkSession
    source = docs.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    wanted = queries.groupBy(F.col(f"`{item_id}`").cast("long").alias("item_id")).agg(
        F.sort_array(F.collect_set(F.col(f"`{item_text}`"))).alias("texts"))
    wanted = materialize(wanted.withColumn("chars", F.aggregate("texts", F.lit(0).cast("long"), lambda a, t: a + F.length(t))))
    passes = max(1, math.ceil((wanted.agg(F.sum("chars")).first()[0] or 0) / PASS_CHARS))
    results = []
    for i in range(passes):
        part = wanted.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == i).orderBy("item_id")
        index = QueryIndex([(r.item_id, r.texts) for r in part.select("item_id", "texts").collect()])
        results.append(_search(source, spark.sparkContext, index, top))
    out = results[0]
    for x in results[1:]:
        out = out.unionByName(x)
    return out


def _search(source: DataFrame, context, index: QueryIndex, top: int) -> DataFrame:
    """The best documents for the queries of one index."""
    sent = context.broadcast(index)
    counted = source.select("text").mapInArrow(lambda b: _statistics(b, sent), "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    counts = dict(map(tuple, counted.collect()))
    sent.unpersist()
    documents, length = counts.get(-1, 0), counts.get(-2, 0)
    index.weigh(documents, counts)
    weighed = context.broadcast(index)
    heaps = source.mapInArrow(lambda b: _best(b, weighed, documents, length, top), "query long, doc_id long, score long")
    groups = _ranked(heaps.withColumn("part", F.spark_partition_id() % MERGE_GROUPS), top, "query", "part")
    best = materialize(_ranked(groups.drop("rank", "part"), top, "query"))
    weighed.unpersist()
    ids = source.sparkSession.createDataFrame(list(enumerate(index.ids)), "query long, item_id long")
    return best.join(F.broadcast(ids), "query").select("item_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score")


def benchmark_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty documents nearest to each benchmark item."""
    return best_documents(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
