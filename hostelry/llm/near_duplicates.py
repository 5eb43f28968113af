"""Near duplicates by MinHash: banded minima, signature check, exact check, components.

Each text becomes the set of its distinct shingles (runs of ``WORDS`` words) as
64-bit hashes.  Texts with equal sets are one class.  The work then runs on
classes:

1. Hash minima under many universal hash functions, cut into bands.  Of the
   classes with an equal band the smallest is the hub, and classes with a common
   hub are compared.  Near ones form a cell: those that reach the same smallest
   hub in two steps.  A chain of texts, each like the next, so has many cells.
2. A cell is dealt out in blocks of about ``BLOCK`` classes.  The pairs within a
   block, and those between two blocks, are compared in a task each; a text goes
   to the blocks of its own cell and of cells that it has a hub in common with.
   Pairs whose signatures agree enough are confirmed on the full sets.  A task
   returns only links that join two groups it had not joined yet, so its output
   is smaller than its input however alike the texts are.
3. Connected components of the confirmed links.

Bands are as long as the threshold allows: a pair at the threshold is missed with a
probability of at most 2 in a million, and a more similar one more rarely.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostelry.llm.common import map_groups, map_texts, materialize, read_table
from hostelry.llm.components import connected_components

WORDS = 5
THRESHOLD_PERCENT = 85
MINIMA = 600
MOST_MISSED = 2e-6
BLOCK = 256
#: How far below the threshold an estimate from all minima may lie, in standard deviations.
SLACK = 5.5

_MIX = np.uint64(0x9E3779B97F4A7C15)


def _hash_functions(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Factors and offsets of ``n`` universal hash functions x -> a * x + b on 32 bits."""
    rng = np.random.default_rng(20240501)
    a = rng.integers(0, 2**32, n, dtype=np.uint32) | np.uint32(1)
    return a, rng.integers(0, 2**32, n, dtype=np.uint32)


_A, _B = _hash_functions(MINIMA)


def band_rows(percent: int) -> int:
    """Minima in a band: the most with which a pair at the threshold is missed no more often than ``MOST_MISSED``."""
    rows = range(MINIMA, 1, -1)
    return next((r for r in rows if (1 - (percent / 100) ** r) ** (MINIMA // r) <= MOST_MISSED), 1)


def shingle_set(text: str, words: int = WORDS) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``words`` words in ``text``.

    Only A-Z are lower-cased, and words end at ASCII white space, which is what
    ``bytes.lower`` and ``bytes.split`` do.  A text with fewer words is one
    shingle; one without words has none.
    """
    found = text.encode("utf-8", "replace").lower().split()
    if not found:
        return np.empty(0, np.uint64)
    one = np.fromiter(map(xxhash.xxh64_intdigest, found), np.uint64, len(found))
    size = min(words, len(found))
    n = len(found) - size + 1
    out = np.full(n, size, np.uint64)
    for i in range(size):
        out = out * _MIX + one[i : i + n]
        out ^= out >> np.uint64(29)
    return np.unique(out)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The minimum of each hash function over the set."""
    x = (shingles >> np.uint64(32)).astype(np.uint32)
    low = np.full(len(_A), 2**32 - 1, np.uint32)
    held = np.empty((min(len(x), 256), len(_A)), np.uint32)
    for i in range(0, len(x), 256):
        part = x[i : i + 256, None]
        value = held[: len(part)]
        np.multiply(part, _A, out=value)
        value += _B
        np.minimum(low, value.min(axis=0), out=low)
    return low


def _describe(texts: list[str], rows: int) -> list:
    """Set size, digest of the set and band keys of each text; without words the latter two are null."""
    sizes, digests, keys = [], [], []
    for text in texts:
        s = shingle_set(text)
        sizes.append(len(s))
        if len(s):
            digests.append(xxhash.xxh3_128_hexdigest(s.tobytes()))
            bands = signature(s)[: MINIMA // rows * rows].reshape(-1, rows)
            keys.append([xxhash.xxh3_64_intdigest(b.tobytes(), i) - 2**63 for i, b in enumerate(bands)])
        else:
            digests.append(None)
            keys.append(None)
    return [sizes, digests, keys]


def _linked(size_a: int, size_b: int, common: int, percent: int) -> bool:
    return 100 * common >= percent * (size_a + size_b - common)


def _links(group: dict, percent: int) -> list[tuple[int, int]]:
    """Confirmed links within one block, or between the two blocks of a pair, that join new groups."""
    ids, side, split = group["id"].to_pylist(), np.array(group["side"].to_pylist()), group["apart"][0].as_py()
    if len(ids) < 2 or split and side.all() == side.any():
        return []
    sets = [shingle_set(t) for t in group["text"].to_pylist()]
    sizes = np.array([len(s) for s in sets])
    signs = np.stack([signature(s) for s in sets])
    root = list(range(len(ids)))
    least = percent / 100 - SLACK * (percent / 100 * (1 - percent / 100) / MINIMA) ** 0.5

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    links = []
    for i in range(len(ids) - 1):
        rest = np.arange(i + 1, len(ids))
        if split:
            rest = rest[side[rest] != side[i]]
        low, high = np.minimum(sizes[rest], sizes[i]), np.maximum(sizes[rest], sizes[i])
        rest = rest[100 * low >= percent * high]
        alike = (signs[rest] == signs[i]).mean(axis=1) if len(rest) else np.empty(0)
        for j in rest[alike >= least].tolist():
            a, b = find(i), find(j)
            if a != b and _linked(sizes[i], sizes[j], len(np.intersect1d(sets[i], sets[j], True)), percent):
                root[b] = a
                links.append((ids[i], ids[j]))
    return links


def _meetings(classes: DataFrame) -> DataFrame:
    """(id, block, other): each class that shares a band with another one, its own block and every block to compare it with."""
    bands = classes.select("id", F.explode("bands").alias("band"))
    shared = materialize(bands.groupBy("band").agg(F.min("id").alias("hub"), F.max("id").alias("high"))
                         .where("hub < high").select("band", "hub"))
    hubs = materialize(bands.join(shared, "band").select("id", "hub").distinct())
    nearest = hubs.groupBy("id").agg(F.min("hub").alias("near"))
    reached = materialize(hubs.join(nearest, "id").groupBy("hub").agg(F.min("near").alias("near")))
    cells = materialize(hubs.join(reached, "hub").groupBy("id").agg(F.min("near").alias("cell")))
    sizes = materialize(cells.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")))

    placed = cells.join(sizes, "cell").select("id", "cell", F.pmod(F.xxhash64("id"), F.col("blocks")).alias("part"))
    around = materialize(hubs.join(cells, "id").select("hub", F.col("cell").alias("other")).distinct())
    met = hubs.join(around, "hub").select("id", "other").distinct().join(sizes.withColumnRenamed("cell", "other"), "other")
    every = met.select("id", "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("n"))
    return every.join(placed, "id").select("id", F.concat_ws(":", "cell", "part").alias("block"), F.concat_ws(":", "other", "n").alias("other"))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = THRESHOLD_PERCENT) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``percent`` hundredths.

    Returns a row per row of ``docs``: doc_id, n_shingles, component_id (the
    smallest id that links reach from it, its own included) and kept (whether
    it is that document).  Null, empty and blank texts have no shingles and are
    linked with nothing.  Rows that repeat an id are one document; a row whose
    id is null is linked with nothing and kept.  Other columns are not read.
    """
    source = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    rows = band_rows(percent)
    facts = materialize(map_texts(source, lambda texts: _describe(texts, rows), "n_shingles long, digest string, bands array<long>", ["doc_id"]))
    known = facts.where("digest is not null and doc_id is not null")
    classes = materialize(known.groupBy("digest").agg(
        F.min("doc_id").alias("id"), F.count("*").alias("n"), F.any_value("bands").alias("bands")))

    meetings = materialize(_meetings(classes).groupBy("id", "block").agg(F.collect_list("other").alias("others")))
    texts = source.where("doc_id is not null").join(meetings, F.col("doc_id") == F.col("id")).dropDuplicates(["id"])
    dealt = texts.select("id", "text", "block", F.explode("others").alias("other"))
    pairs = dealt.select(F.concat_ws("|", F.least("block", "other"), F.greatest("block", "other")).alias("pair"),
                         "id", (F.col("block") <= F.col("other")).alias("side"), (F.col("block") != F.col("other")).alias("apart"), "text")
    links = map_groups(pairs, "pair", lambda group: _links(group, percent), "a long, b long")

    joined = connected_components(links).withColumnRenamed("node", "id")
    found = classes.join(joined, "id", "left").where("n > 1 or component is not null").select(
        "digest", F.coalesce("component", "id").alias("component"))
    found = materialize(found)
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return facts.drop("bands").join(found, "digest", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.col("doc_id").eqNullSafe(component).alias("kept"))


def document_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The duplicate group of every document."""
    return near_duplicates(read_table(spark, base_dir, "documents"))
