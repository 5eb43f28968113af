"""A quality classifier without labelled texts.

Several rough rules vote on each text (good, bad or no opinion).  Expectation
maximisation finds how far each rule can be trusted from how the votes agree, and
with that how likely each text is good.  A linear scorer over hashed character
trigrams learns these likelihoods, and so also rates what no rule covers.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostelry.llm.common import map_texts, read_table

BUCKETS = 4096
#: Different texts that the scorer is fitted on: those with the smallest hashes.
TRAINING_TEXTS = 3000
KEEP_FROM = 0.5

_SYMBOL = re.compile(r"[#*$%&|<>{}\\^~=_@]")


def _vote(value: float, good: tuple[float, float], bad: tuple[float, float]) -> int:
    """2 for a value in the good range, 0 in the bad one (ends included), else 1."""
    return 2 if good[0] <= value <= good[1] else 0 if bad[0] <= value <= bad[1] else 1


def votes(text: str) -> list[int]:
    """The votes of all rules: 2 for good, 0 for bad, 1 for no opinion."""
    words, lines = text.split(), [x for x in text.split("\n") if x.strip()]
    if not words:
        return [0] * RULES
    n, size = len(words), len(text)
    return [
        _vote(n, (50, np.inf), (0, 15)),
        _vote(len(_SYMBOL.findall(text)) / size, (0, 0.005), (0.03, 1)),
        _vote(len(set(words)) / n ** 0.9, (0.6, np.inf), (0, 0.3)),
        _vote(1 - len(set(lines)) / len(lines), (0, 0.05), (0.2, 1)),
        _vote(sum(map(str.isupper, words)) / n, (0, 0.05), (0.3, 1)),
        _vote(sum(x.rstrip()[-1:] in ".!?…。" for x in lines) / len(lines), (0.7, 1), (0, 0.3)),
        _vote(sum(map(str.isalpha, (w.strip(".,;:!?\"'()") for w in words))) / n, (0.95, 1), (0, 0.8)),
        _vote(sum(map(len, words)) / n, (3, 9), (11, np.inf)),
    ]


RULES = 8
_POWERS = 3 ** np.arange(RULES)


def fit_accuracies(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """For each pattern of votes, the probability that its texts are good.

    Each rule has its own chance of each vote on good and on bad texts, which
    starts from the majority and is improved until the probabilities stay.
    """
    margin = (patterns - 1).mean(axis=1)
    good = 1 / (1 + np.exp(-6 * margin))
    vote = np.eye(3)[patterns]
    for _ in range(rounds):
        logs = []
        for share in (good, 1 - good):
            weight = counts * share
            chance = (np.einsum("p,prv->rv", weight, vote) + 1) / (weight.sum() + 3)
            prior = (weight.sum() + 1) / (counts.sum() + 2)
            logs.append(np.log(prior) + np.einsum("prv,rv->p", vote, np.log(chance)))
        new = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -500, 500)))
        if np.abs(new - good).max(initial=0) < 1e-6:
            break
        good = new
    return good


def features(text: str) -> np.ndarray:
    """The square roots of the shares of hashed trigrams; digits count as one character."""
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    codes = np.where((codes >= 48) & (codes <= 57), np.uint32(48), codes)
    if len(codes) < 3:
        return np.zeros(BUCKETS, np.float32)
    h = (codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1]) * np.uint32(0x85EBCA6B) + codes[2:]
    n = np.bincount((h * np.uint32(0xC2B2AE35)) >> np.uint32(20), minlength=BUCKETS)
    return np.sqrt(n / n.sum()).astype(np.float32)


def fit_scorer(x: np.ndarray, target: np.ndarray, steps: int = 300) -> tuple[np.ndarray, float]:
    """Weights and offset of a logistic regression on probabilities, by gradient descent with momentum."""
    w, b = np.zeros(x.shape[1], np.float32), 0.0
    speed, pace = np.zeros_like(w), 0.0
    for _ in range(steps):
        error = (1 / (1 + np.exp(-(x @ w + b))) - target).astype(np.float32)
        speed = 0.9 * speed - 2.0 * (x.T @ error / len(x) + 1e-5 * w)
        pace = 0.9 * pace - 0.5 * float(error.mean())
        w, b = w + speed, b + pace
    return w, b


def training_texts(source: DataFrame) -> DataFrame:
    """``TRAINING_TEXTS`` different texts, or all if there are fewer; copies count once.

    The hashes are sorted alone, and only texts up to the last one chosen are read after that.
    """
    hashed = source.where(F.length(F.trim("text")) > 0).select(F.xxhash64("text").alias("hash"), "text")
    last = hashed.select("hash").distinct().orderBy("hash").limit(TRAINING_TEXTS).agg(F.max("hash")).first()[0]
    return hashed.where(F.col("hash") <= F.lit(last)).dropDuplicates(["hash"]).orderBy("hash").select("text")


def rate_quality(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: doc_id, score (0 to 1, the scorer's probability that the text is good) and kept (0.5 or more).

    Votes are counted over all texts.  Null, empty and blank texts score 0.
    Repeated rows are each rated.  Other columns are not read.
    """
    context = docs.sparkSession.sparkContext
    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    code = map_texts(source, lambda texts: [[int(_POWERS @ votes(t)) for t in texts]], "votes int", [])
    table = np.array([tuple(r) for r in code.groupBy("votes").count().collect()], np.int64).reshape(-1, 2)
    good = fit_accuracies(table[:, :1] // _POWERS % 3, table[:, 1])
    likely = dict(zip(table[:, 0].tolist(), good.tolist(), strict=True))

    chosen = training_texts(source)
    sample = map_texts(chosen, lambda texts: [[int(_POWERS @ votes(t)) for t in texts], [features(t).tobytes() for t in texts]],
                       "votes int, x binary", []).collect()
    x = np.frombuffer(b"".join(bytes(r.x) for r in sample), np.float32).reshape(-1, BUCKETS)
    weights = context.broadcast(fit_scorer(x, np.array([likely[r.votes] for r in sample])) if len(x) else (np.zeros(BUCKETS), 0.0))

    def score(texts: list[str]) -> list:
        w, b = weights.value
        return [[float(1 / (1 + np.exp(-(features(t) @ w + b)))) if t.strip() else 0.0 for t in texts]]

    return map_texts(source, score, "score double", ["doc_id"]).withColumn("kept", F.col("score") >= KEEP_FROM)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quality score of every document."""
    return rate_quality(read_table(spark, base_dir, "documents"))
