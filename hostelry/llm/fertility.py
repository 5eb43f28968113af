"""Quality rules on how well public vocabularies fit a text.

Prose in a language that a vocabulary knows splits into few long tokens of many
kinds.  Encoded data, symbols and endless repetition do not.  Each text gets its
characters per token, share of byte tokens and entropy of tokens under one
vocabulary, and characters per token, share of tokens without a letter or digit
and entropy under another, and is compared with the bulk of the texts in its script.
"""

from __future__ import annotations

import os
from collections import defaultdict
from itertools import count, islice

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hostelry.llm.common import map_texts, materialize, read_table
from hostelry.llm.pieces import default_model

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
#: How far beyond the quartiles a text may lie, in distances between them, and the least such distance of each measure.
FENCE = 3.0
LEAST_SPREAD = {"chars_per_token": 0.15, "byte_share": 0.01, "token_entropy": 0.25,
                "bpe_chars_per_token": 0.15, "bpe_mark_share": 0.01, "bpe_token_entropy": 0.25}

#: The first code points of blocks of letters, and the script of each.
SCRIPTS = [(0, "Latin"), (0x370, "Greek"), (0x400, "Cyrillic"), (0x530, "other"), (0x590, "Hebrew"), (0x600, "Arabic"),
           (0x780, "other"), (0x900, "Devanagari"), (0x980, "other"), (0xE00, "Thai"), (0xE80, "other"), (0x1E00, "Latin"),
           (0x2000, "other"), (0x3040, "Japanese"), (0x3100, "other"), (0x3400, "Chinese"), (0xA000, "other"), (0xAC00, "Korean"),
           (0xD7B0, "other")]
_FIRST = np.array([s[0] for s in SCRIPTS])
_IS_LETTER = np.array([chr(i).isalpha() for i in range(2**16)])
#: Words whose tokens a worker remembers.
KNOWN_WORDS = 400_000
_SYMBOLS = [c.encode() for c in "#*$%&|<>"]
_FACTS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, script string, "
          "chars_per_token double, byte_share double, token_entropy double, "
          "bpe_chars_per_token double, bpe_mark_share double, bpe_token_entropy double")


def repeated_words(words: np.ndarray) -> int:
    """Words that lie in a run of three which the text holds twice or more; ``words`` are numbers."""
    if len(words) < 4:
        return 0
    _, pairs = np.unique(words[:-2] * (int(words.max()) + 1) + words[1:-1], return_inverse=True)
    _, which, n = np.unique(pairs * (int(words.max()) + 1) + words[2:], return_inverse=True, return_counts=True)
    again = n[which] > 1
    covered = np.zeros(len(words), bool)
    for i in range(3):
        covered[i : i + len(again)] |= again
    return int(covered.sum())


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [x for x in text.split("\n") if x.strip(" \t\r\v\f")]
    return len(lines) - len(set(lines))


def script_of(text: str) -> str:
    """The script with the most letters, or ``none`` without any."""
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    codes = codes[_IS_LETTER[np.minimum(codes, 2**16 - 1)] | (codes >= 2**16)]
    if not len(codes):
        return "none"
    n = np.bincount(np.searchsorted(_FIRST, codes, "right") - 1, minlength=len(SCRIPTS))
    return SCRIPTS[int(n.argmax())][1]


def _entropy(counts: np.ndarray) -> float:
    share = counts / counts.sum()
    return float(-(share * np.log2(share)).sum())


class Measures:
    """Facts about texts under two vocabularies; each distinct word is split into tokens once as long as it is remembered."""

    def __init__(self, pieces: bytes, bpe: str) -> None:
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.given = pieces, bpe
        self.pieces, self.bpe = SentencePieceProcessor(model_proto=pieces), Tokenizer.from_str(bpe)
        self.bpe.encode_special_tokens = True
        self.is_byte = np.array([self.pieces.is_byte(i) for i in range(self.pieces.get_piece_size())])
        # A token that is part of a character counts as a letter.
        tokens = self.bpe.decode_batch([[i] for i in range(self.bpe.get_vocab_size())], skip_special_tokens=False)
        self.is_mark = np.array([not any(c.isalnum() or c == "\ufffd" for c in t) for t in tokens])
        self._forget()

    def _forget(self) -> None:
        self.known: defaultdict[bytes, int] = defaultdict(count().__next__)
        self.chars, self.split = np.empty(0, np.int64), (_Split([]), _Split([]))

    @classmethod
    def from_files(cls, pieces_path: str, bpe_path: str) -> Measures:
        with open(pieces_path, "rb") as pieces, open(bpe_path, encoding="utf-8") as bpe:
            return cls(pieces.read(), bpe.read())

    def __reduce__(self) -> tuple:
        return Measures, self.given

    def __call__(self, texts: list[str]) -> list:
        if len(self.known) > KNOWN_WORDS:
            self._forget()
        raws = [t.encode("utf-8", "replace") for t in texts]
        words = [np.fromiter(map(self.known.__getitem__, r.split()), np.int64) for r in raws]
        new = [w.decode() for w in islice(self.known, len(self.chars), None)]
        self.chars = chars = np.append(self.chars, np.array([len(w) for w in new], np.int64))
        if new:
            self.split[0].add(self.pieces.encode(new, num_threads=1))
            self.split[1].add([e.ids for e in self.bpe.encode_batch_fast([f" {w}" for w in new], add_special_tokens=False)])
        split = list(zip(self.split, (self.is_byte, self.is_mark), strict=True))
        rows = []
        for text, raw, own in zip(texts, raws, words, strict=True):
            facts = [len(own), int(chars[own].sum()), sum(map(raw.count, _SYMBOLS)), repeated_lines(text), repeated_words(own),
                     script_of(text)]
            for tokens, special in split:
                if len(own):
                    ids = tokens.of(own)
                    facts += [facts[1] / len(ids), float(special[ids].mean()), _entropy(np.unique(ids, return_counts=True)[1])]
                else:
                    facts += [None, None, None]
            rows.append(facts)
        return list(zip(*rows, strict=True))


class _Split:
    """The tokens of numbered words."""

    def __init__(self, tokens: list[list[int]]) -> None:
        self.sizes = np.array([len(t) for t in tokens], np.int64)
        self.ids = np.fromiter((i for t in tokens for i in t), np.int64, int(self.sizes.sum()))
        self.starts = np.cumsum(self.sizes) - self.sizes

    def add(self, tokens: list[list[int]]) -> None:
        """The tokens of the words that come next."""
        more = _Split(tokens)
        self.starts = np.append(self.starts, more.starts + len(self.ids))
        self.sizes, self.ids = np.append(self.sizes, more.sizes), np.append(self.ids, more.ids)

    def of(self, words: np.ndarray) -> np.ndarray:
        n = self.sizes[words]
        return self.ids[np.repeat(self.starts[words] - np.cumsum(n) + n, n) + np.arange(n.sum())]


def _failed() -> Column:
    return (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))


def rejection_bands(facts: DataFrame) -> DataFrame:
    """Per script, the lowest and highest value of each measure that is kept, from all texts that pass the word rules."""
    names = list(LEAST_SPREAD)
    quartiles = facts.where(~_failed() & (F.col("script") != "none")).groupBy("script").agg(
        *[F.percentile_approx(n, [0.25, 0.75], 10_000).alias(n) for n in names])
    bands = []
    for n in names:
        reach = FENCE * F.greatest(F.col(n)[1] - F.col(n)[0], F.lit(LEAST_SPREAD[n]))
        bands += [(F.col(n)[0] - reach).alias(f"low_{n}"), (F.col(n)[1] + reach).alias(f"high_{n}")]
    return quartiles.select("script", *bands)


def second_model() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def rate_texts(docs: DataFrame, model_path: str, doc_id: str = "doc_id", text: str = "text",
               bpe_path: str | None = None) -> DataFrame:
    """Word and token measures of each text, and whether it is kept.

    ``base_failed`` marks texts with fewer than 50 words or mostly repeated ones.
    The others are kept if each token measure of both vocabularies lies in the band of their script.
    Null and empty texts have no words and fail, and texts without letters are not kept: what is usual
    among them says nothing.  Repeated rows are each rated.
    """
    measures = docs.sparkSession.sparkContext.broadcast(Measures.from_files(model_path, bpe_path or second_model()))
    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    facts = materialize(map_texts(source, lambda texts: measures.value(texts), _FACTS, ["doc_id"]))
    bands = F.broadcast(rejection_bands(facts))  # a row for each of the scripts above
    inside = F.col("script") != "none"
    for n in LEAST_SPREAD:
        inside &= F.col(n).between(F.col(f"low_{n}"), F.col(f"high_{n}"))
    return facts.join(bands, "script", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", _failed().alias("base_failed"),
        (~_failed() & F.coalesce(inside, F.lit(False))).alias("kept"), "script", *LEAST_SPREAD)


def document_fertility(spark: SparkSession, base_dir: str) -> DataFrame:
    """The measures of every document."""
    return rate_texts(read_table(spark, base_dir, "documents"), default_model())
