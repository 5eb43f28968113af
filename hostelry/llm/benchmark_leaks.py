"""Benchmark passages in documents, found by the q-gram lemma and confirmed by banded alignment.

A passage of m characters that occurs with at most k edits shares at least
m + 1 - q * (k + 1) q-grams with its original, and they lie on diagonals at most
k apart (Jokinen and Ukkonen, 1991).  Shared q-grams are therefore counted in
overlapping bands of diagonals; only a band that reaches the bound is aligned.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostelry.llm.common import map_texts, read_table

Q = 8
#: Edits allowed in a passage, as a share of its characters.
EDITS = 0.1
#: Benchmark characters searched for at once.  A larger benchmark takes several passes.
PASS_CHARS = 8_000_000

#: What the first half of a hash is multiplied by when 1, 2 and 4 characters are joined to as many more.
_FACTORS = ((1, np.uint32(0x01000193)), (2, np.uint32(0x85EBCA6B)), (4, np.uint32(0xC2B2AE35)))
_TABLE_BITS = 22
#: A band's key holds its item above this bit, and below it the band's number, counted from _CELL_ZERO.
_ITEM_SHIFT, _CELL_ZERO = 40, 2**39
_SLOTS = 2**14 - 1
#: The least number of diagonals in a cell, as a power of two.
_LEAST_SHIFT = 4
#: Characters of a text whose q-grams are paired with those of the items at once.
_WINDOW = 2**17


def _lower_table() -> np.ndarray:
    """Lower case of each code point of the Basic Multilingual Plane that has a single one; white space as a blank."""
    low = np.arange(2**16, dtype=np.uint32)
    for i in range(2**16):
        c = chr(i)
        if c.isspace():
            low[i] = 32
        elif len(x := c.lower()) == 1:
            low[i] = ord(x)
    return low


_LOW = _lower_table()


def folded(text: str) -> np.ndarray:
    """The code points of ``text`` in lower case; offsets stay those of the text."""
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    return np.where(codes < 2**16, _LOW[np.minimum(codes, 2**16 - 1)], codes)


def qgram_hashes(codes: np.ndarray) -> np.ndarray:
    """A hash of the eight characters from each place on."""
    h = codes * np.uint32(0x9E3779B1)
    for step, factor in _FACTORS:
        if len(h) <= step:
            return np.empty(0, np.uint32)
        h = h[:-step] * factor + h[step:]
    return h ^ (h >> np.uint32(15))


def edit_budget(size: int) -> int:
    """Edits allowed in a passage of ``size`` characters: the share, less where the lemma would not bind."""
    return max(0, min(int(EDITS * size), (size - Q) // Q))


def align(item: np.ndarray, region: np.ndarray, budget: int) -> tuple[int, int, int] | None:
    """The best place of ``item`` in ``region``: (edits, start, end), or None beyond ``budget`` edits.

    ``region`` starts where the band's first diagonal meets the item's first
    character.  Row i of the table holds the cells of the diagonals 0 to
    ``width`` only.  Ties go to the earliest end.
    """
    width = len(region) - len(item)
    same = region.tobytes().find(item.tobytes())
    if same >= 0 and same % region.itemsize == 0:
        return 0, same // region.itemsize, same // region.itemsize + len(item)
    away = np.arange(width + 1)
    cost, start = np.zeros(width + 1, np.int32), away.copy()
    far = np.int32(len(item) + 1)
    for i, c in enumerate(item):
        # From the diagonal itself (match or replace), or from the next one (a character of the item is left out).
        step = cost + (region[i : i + width + 1] != c)
        skip = np.append(cost[1:] + 1, far)
        begun = np.where(skip < step, np.append(start[1:], 0), start)
        step = np.minimum(step, skip)
        # From earlier diagonals in this row: characters of the region between those of the item.
        low = np.minimum.accumulate((step - away) * (width + 1) + away)
        source = low % (width + 1)
        cost, start = (step[source] + away - source).astype(np.int32), begun[source]
        if cost.min() > budget:
            return None
    best = int(cost.argmin())
    return int(cost[best]), int(start[best]), best + len(item)


class PassageIndex:
    """The q-grams of some benchmark items, sorted by hash."""

    def __init__(self, items: list[tuple[int, str]]) -> None:
        self.ids = [i for i, _ in items]
        self.codes = [folded(t.strip()) for _, t in items]
        size = np.array([len(c) for c in self.codes], np.int64)
        grams = [qgram_hashes(c) for c in self.codes]
        # A q-gram counts once for each item.  Where an item repeats some (a row of dashes), fewer edits are allowed, so
        # that the bound stays above the few q-grams that many texts share with it.
        places = [np.sort(np.unique(g, return_index=True)[1]) for g in grams]
        self.budget = [max(0, min(edit_budget(len(c)), (len(p) - 1) // Q - (len(p) < len(g))))
                       for c, g, p in zip(self.codes, grams, places, strict=True)]
        self.need = np.maximum(1, np.array([len(p) for p in places], np.int64) - Q * np.array(self.budget, np.int64))
        #: Diagonals in a cell, as a power of two: 2k + 1 at least, so that k edits either way stay within two cells.
        self.shift = np.array([max(_LEAST_SHIFT, (2 * k).bit_length()) for k in self.budget], np.int64)
        #: How far a band reaches in the text.
        self.reach = int((size + (2 << self.shift)).max(initial=0))
        places = self._rare_places([g[p] for g, p in zip(grams, places, strict=True)], places)
        item = np.repeat(np.arange(len(items)), [len(p) for p in places])
        place = np.concatenate([np.empty(0, np.int64), *places])
        hashes = np.concatenate([np.empty(0, np.uint32), *[g[p] for g, p in zip(grams, places, strict=True)]])
        order = np.argsort(hashes, kind="stable")
        self.hashes = hashes[order]
        self.entries = np.stack([item, place, self.shift[item], self.need[item]], axis=1).astype(np.int32)[order]
        self.known = np.zeros(2**_TABLE_BITS, bool)
        self.known[self.hashes >> np.uint32(32 - _TABLE_BITS)] = True

    def _rare_places(self, grams: list[np.ndarray], starts: list[np.ndarray]) -> list[np.ndarray]:
        """Where each item's different q-grams start, without its most common ones.

        An occurrence may share any of the q-grams, so the bound falls by one for
        each that is left out; a third of it stays.
        """
        kinds, count = np.unique(np.concatenate([np.empty(0, np.uint32), *grams]), return_counts=True)
        places = []
        for i, (g, start) in enumerate(zip(grams, starts, strict=True)):
            spare = int(self.need[i]) - max(1, -(-int(self.need[i]) // 3))
            common_first = np.argsort(-count[np.searchsorted(kinds, g)], kind="stable")
            places.append(np.sort(start[common_first[spare:]]))
            self.need[i] -= spare
        return places

    def find(self, text: str) -> list[tuple[int, int, int, int]]:
        """(item, start, end, edits) of the passages in ``text``, without those that overlap a better one of their item."""
        codes = folded(text)
        grams = qgram_hashes(codes)
        at = np.flatnonzero(self.known[grams >> np.uint32(32 - _TABLE_BITS)])
        # Windows overlap by as much as a band can hold, so each band lies wholly in one of them.
        edges = [(np.searchsorted(at, a), np.searchsorted(at, a + _WINDOW + self.reach)) for a in range(0, len(grams), _WINDOW)]
        bands = [b for i, j in edges if len(b := self._bands(at[i:j], grams))]
        return self._confirmed(codes, np.unique(np.concatenate(bands))) if bands else []

    def _bands(self, at: np.ndarray, grams: np.ndarray) -> np.ndarray:
        """The bands in which the q-grams at the places ``at`` of a text reach the bound of an item."""
        none = np.empty(0, np.int64)
        low = np.searchsorted(self.hashes, grams[at])
        n = np.searchsorted(self.hashes, grams[at], "right") - low
        if not n.any():
            return none
        at, low, n = (x[n > 0] for x in (at, low, n))
        # Where a text repeats a q-gram, its first and last place in each stretch as long as a cell fall into all cells that any does.
        stretch = (at >> _LEAST_SHIFT << 32) + grams[at]
        first, last = np.unique(stretch, return_index=True)[1], len(at) - 1 - np.unique(stretch[::-1], return_index=True)[1]
        if len(first) < len(at):
            kept = np.union1d(first, last)
            at, low, n = at[kept], low[kept], n[kept]
        entry = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
        item, place, shift, need = self.entries[entry].T
        cell = (np.repeat(at.astype(np.int32), n) - place) >> shift
        # Cells are first counted by a few bits: two neighbours that stay below the bound there are below it anyway.
        slot = (item * np.int32(7919) + cell) & _SLOTS
        count = np.bincount(slot, minlength=_SLOTS + 1)
        many = count[slot] + np.maximum(count[slot - 1], count[(slot + 1) & _SLOTS]) >= need
        if not many.any():
            return none
        key = (item[many].astype(np.int64) << _ITEM_SHIFT) + cell[many] + _CELL_ZERO
        return np.concatenate([self._dense(key - side, place[many]) for side in (0, 1)])

    def _dense(self, key: np.ndarray, place: np.ndarray) -> np.ndarray:
        """The bands with enough shared q-grams; a q-gram of the item counts once however often the text repeats it."""
        order = np.lexsort((place, key))
        key, place = key[order], place[order]
        first = np.ones(len(key), bool)
        first[1:] = (key[1:] != key[:-1]) | (place[1:] != place[:-1])
        bands, shared = np.unique(key[first], return_counts=True)
        return bands[shared >= self.need[bands >> _ITEM_SHIFT]]

    def _confirmed(self, codes: np.ndarray, bands: np.ndarray) -> list[tuple[int, int, int, int]]:
        hits = []
        for band in bands.tolist():
            k, first = band >> _ITEM_SHIFT, (band & (2**_ITEM_SHIFT - 1)) - _CELL_ZERO
            item, budget = self.codes[k], self.budget[k]
            begin, span = first << int(self.shift[k]), 2 << int(self.shift[k])
            region = np.full(span + len(item), 0xFFFFFFFF, np.uint32)
            a, b = max(0, begin), min(len(codes), begin + len(region))
            region[a - begin : b - begin] = codes[a:b]
            if best := align(item, region, budget):
                hits.append((best[0], self.ids[k], max(0, begin + best[1]), min(len(codes), begin + best[2])))
        kept: list[tuple[int, int, int, int]] = []
        for edits, k, start, end in sorted(set(hits)):
            if all(k != o[0] or end <= o[1] or start >= o[2] for o in kept):
                kept.append((k, start, end, edits))
        return sorted(kept, key=lambda x: (x[1], x[2], x[0]))


def _indexes(benchmark: DataFrame) -> Iterator[Broadcast]:
    """The benchmark's q-grams on every executor, in parts of bounded size."""
    items = benchmark.where(F.length(F.trim("text")) >= Q).select(F.col("item_id").cast("long"), "text")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = max(1, math.ceil(chars / PASS_CHARS))
    for i in range(passes):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == i)
        yield benchmark.sparkSession.sparkContext.broadcast(PassageIndex([tuple(r) for r in part.collect()]))


def find_passages(docs: DataFrame, benchmark: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """A row for each benchmark passage in each text: ``keep``, item_id, start, end and edits.

    Offsets are code points, the end exclusive.  Letter case and the kind of
    white space do not matter; up to a tenth of the item's characters may be
    edited, fewer in an item that mostly repeats itself.  Null and empty texts have no passage; items that are null or
    shorter than ``Q`` characters have no q-gram and match nothing.  Repeated
    items are each reported.  The benchmark is searched for in passes of at
    most about ``PASS_CHARS`` characters, so what is sent to the executors
    stays bounded.
    """
    found = [map_texts(docs, lambda texts, index=index: [[index.value.find(t) for t in texts]],
                       "_hits array<struct<item_id: long, start: long, end: long, edits: long>>", keep, text)
             for index in _indexes(benchmark)]
    hits = reduce(DataFrame.unionByName, found)
    return hits.select(*keep, F.explode("_hits").alias("_hit")).select(*keep, "_hit.*")


def without_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark passage; rows with a null text stay."""
    kept = docs
    for index in _indexes(benchmark):
        columns = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
        clean = map_texts(kept.select(columns, F.col(f"`{text}`").alias("text")),
                          lambda texts, index=index: [[not index.value.find(t) for t in texts]], "clean boolean", ["row"])
        kept = clean.where("clean").select("row.*")
    return kept


def leaked_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every benchmark passage in every document."""
    docs = read_table(spark, base_dir, "documents")
    return find_passages(docs, read_table(spark, base_dir, "benchmark"), ["doc_id"])
