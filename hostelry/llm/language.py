"""Language identification by rank order: out-of-place distance between n-gram profiles.

A language's profile is its most frequent letter n-grams in order of frequency.
A document is ranked the same way, and the language whose profile has its
n-grams nearest to the same places wins (Cavnar and Trenkle, 1994).
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hostelry.llm.common import map_texts, read_table

#: N-grams in a profile, of one to three letters; a word's ends count as a letter in them.
PROFILE = 400
#: The language of a text without letters, or of any text when nothing was learnt.
UNKNOWN = "und"

_WORD = re.compile(r"[^\W\d_]+")
_BITS = np.uint64(21)
_SPACE = 32


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of the words in ``text``, as packed code points, and their counts."""
    words = _WORD.findall(text.lower())
    if not words:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    one = np.frombuffer(f" {' '.join(words)} ".encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    two = (one[:-1] << _BITS) | one[1:]
    three = ((two[:-1] << _BITS) | one[2:])[one[1:-1] != _SPACE]
    return np.unique(np.concatenate([one[one != _SPACE], two, three]), return_counts=True)


def ranked(text: str, size: int = PROFILE) -> np.ndarray:
    """The ``size`` most frequent n-grams of ``text`` in order; equal counts by code point."""
    grams, counts = ngram_counts(text)
    return grams[np.argsort(-counts, kind="stable")[:size]]


def learn_profiles(docs: DataFrame, text: str = "text", lang: str = "lang", size: int = PROFILE) -> DataFrame:
    """(lang, gram, rank) with the ``size`` most frequent n-grams of each language over all its texts.

    Rows without a language or text teach nothing.  Counts are added up per
    slice of a partition before they are shuffled.
    """
    def count(texts: list[str]) -> list:
        found = [ngram_counts(t) for t in texts]
        return [[g.astype(np.int64) for g, _ in found], [c for _, c in found]]

    known = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    grams = map_texts(known, count, "grams array<long>, counts array<long>", [lang], text)
    each = grams.select(F.col(lang).alias("lang"), F.explode(F.arrays_zip("grams", "counts")).alias("g"))
    total = each.groupBy("lang", F.col("g.grams").alias("gram")).agg(F.sum("g.counts").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    # Spark limits each task to the first rows of a language before they are shuffled.
    best = total.withColumn("number", F.row_number().over(order)).where(F.col("number") <= size)
    return best.select("lang", "gram", (F.col("number") - 1).alias("rank"))


class Profiles:
    """Profiles of a few languages as one table: a row per n-gram, a column per language."""

    def __init__(self, rows: list[tuple[str, int, int]], size: int = PROFILE) -> None:
        self.size = size
        self.langs = sorted({r[0] for r in rows})
        self.grams = np.unique(np.array([r[1] for r in rows], np.uint64))
        self.places = np.full((len(self.grams) + 1, len(self.langs)), -1, np.int32)
        at = {lang: i for i, lang in enumerate(self.langs)}
        for lang, gram, rank in rows:
            self.places[np.searchsorted(self.grams, np.uint64(gram)), at[lang]] = rank

    def distances(self, grams: np.ndarray) -> np.ndarray:
        """Per language, the mean distance of the ranked n-grams from their place in its profile, 0 to 1.

        An n-gram that a profile lacks counts as ``size`` places away.
        """
        found = np.searchsorted(self.grams, grams)
        found[self.grams[np.minimum(found, len(self.grams) - 1)] != grams] = len(self.grams)
        places = self.places[found]
        away = np.abs(places - np.arange(len(grams))[:, None])
        return np.where(places < 0, self.size, away).mean(axis=0) / self.size

    def predict(self, text: str) -> tuple[str, float]:
        """The nearest language, the first by name among equals, and 1 less its distance."""
        if not self.langs or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        grams = ranked(text, self.size)
        away = self.distances(grams)
        best = int(away.argmin())
        return self.langs[best], float(1 - away[best])


def identify_languages(docs: DataFrame, profiles: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """The columns ``keep`` of ``docs`` with lang_pred and score (0 to 1, higher for a closer match).

    Null texts and texts without a letter get ``und`` and 0.  Repeated rows are each judged.  The profiles are
    at most ``PROFILE`` rows a language, and are sent to every executor.
    """
    model = docs.sparkSession.sparkContext.broadcast(Profiles([tuple(r) for r in profiles.collect()]))

    def predict(texts: list[str]) -> list:
        return list(zip(*map(model.value.predict, texts), strict=True))

    return map_texts(docs, predict, "lang_pred string, score double", keep, text)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document belongs to the fifth that is kept out of learning; false for a null id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def learnt_from(docs: DataFrame) -> DataFrame:
    """Profiles from the documents that are not held out."""
    return learn_profiles(docs.where(F.crc32(F.col("doc_id").cast("string")) % 5 != 0))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The predicted language of every document."""
    docs = read_table(spark, base_dir, "documents")
    found = identify_languages(docs, learnt_from(docs), ["doc_id"])
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
