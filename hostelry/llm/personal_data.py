"""Personal data in texts: strict patterns, and a semi-Markov random field for what they miss.

The patterns find well-formed addresses and numbers.  The field reads the places
around digits and at-signs as a row of tokens, scores whole runs of tokens as one
entity each by features of the run (its digits, groups, checksum, the word before
it), and picks the best set of runs and types together (Sarawagi and Cohen, 2004).
It learns from what the patterns find in a sample of the texts, partly without the
leading plus of a phone number, and so also finds numbers written in other ways.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostelry.llm.common import map_texts, read_table

KINDS = ("email", "ip", "card", "phone")
#: Tokens in an entity at most.
LONGEST = 14
#: Characters around a digit or at-sign that are read with it.
MARGIN = 16
#: First tokens whose runs are scored at a time.
PART = 4096
#: Places the field is fitted on: those with the smallest hashes.
TRAINING_PLACES = 800

# A run of digits can only match from its start, which the look-behind says so that long runs are read once.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_SIGN = re.compile(r"[0-9@](?:[^\S\n]?[0-9@.()+-])*")
_REST = re.compile(r"[\w.-]{0,40}")
_TOKEN = re.compile(r"[^\W\d_]+|[0-9]+|\s+|.", re.S)
_ADDRESS = re.compile(r"[\w.%+-]+ ?@ ?[\w-]+( ?\.[\w-]+)+")
_WORD = re.compile("[a-z-]+")
_CUES = {"email": "mail email e-mail", "ip": "ip host address", "card": "card visa mastercard", "phone": "phone tel call mobile fax"}

Span = tuple[int, int, int]  # start, number of the kind, end


def luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[-1::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _emails(text: str) -> list[Span]:
    """Each at-sign with a domain after it, from the first character of the name before it."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append((start, 0, domain.end()))
            free = domain.end()
        at = text.find("@", domain.end() if domain else at + 1)
    return found


def base_spans(text: str) -> list[Span]:
    """What the strict patterns find, by start and kind."""
    found = _emails(text)
    found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and luhn(digits):
            found.append((m.start(), 2, m.end()))
    found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return sorted(found)


def places(text: str) -> list[tuple[int, int]]:
    """The parts of ``text`` that the field reads: around digits and at-signs, up to a word's end, joined where they touch."""
    out: list[tuple[int, int]] = []
    for m in _SIGN.finditer(text):
        start, end = max(0, m.start() - MARGIN), _REST.match(text, min(len(text), m.end() + MARGIN)).end()
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], end)
        else:
            out.append((start, end))
    return out


_NAMES = ([f"digits {i}" for i in range(6)] + [f"groups {i}" for i in range(5)] + ["luhn", "no luhn", "no at", "at", "name at domain", "letters",
          "four bytes", "dots", "dashes or blanks", "brackets", "plus", "cut left", "cut right"] + [f"cue {k}" for k in KINDS])
_FEATURE = {n: i for i, n in enumerate(_NAMES)}


def _running(values: np.ndarray) -> np.ndarray:
    """The sum of the values before each place, the one after the last included."""
    return np.concatenate([[0], np.cumsum(values, dtype=np.int64)])


class Lattice:
    """The tokens of a place and the runs of them that may be one entity.

    Features of a run are differences of running counts over the place's characters,
    so that a run costs the same however long it is.
    """

    def __init__(self, text: str) -> None:
        self.text = text
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        kinds, self._at = np.unique(codes, return_inverse=True)
        self._kinds = [chr(c) for c in kinds]
        edges = np.array([m.span() for m in _TOKEN.finditer(text)], np.int64).reshape(-1, 2)
        self.start, self.end, self.size = edges[:, 0], edges[:, 1], len(edges)

        digit, self._alnum = self._is("0123456789"), self._padded(self._is(str.isalnum))
        self._digits = _running(digit)
        self._counts = {name: _running(self._is(signs)) for name, signs in
                        (("dots", "."), ("dashes or blanks", "- "), ("brackets", "()"), ("plus", "+"), ("at", "@"), ("letters", str.isalpha))}
        value = codes[digit].astype(np.int64) - 48
        twice, odd = 2 * value // 10 + 2 * value % 10, np.arange(len(value)) % 2 == 1
        self._sums = np.stack([_running(np.where(odd, twice, value)), _running(np.where(odd, value, twice))])

        group, number = digit[self.start], np.zeros(self.size, np.int64)
        for i in range(3):
            at = np.minimum(self.start + i, self.end - 1)
            number = np.where(self.start + i < self.end, number * 10 + codes[at].astype(np.int64) - 48, number)
        self._groups = _running(group)
        self._bytes = _running(group & (self.end - self.start < 4) & (number < 256))
        self._signs = _running(self._is(lambda c: c.isdecimal() or c == "@")[self.start])
        word = self._alnum[self.start + 2]
        self._word_ends = word
        self._first = np.flatnonzero(word | self._is("+(")[self.start])
        solid, joint = self._padded(self._is(lambda c: not c.isspace())), self._padded(self._is(".-@+("))
        self._cut_left = self._alnum[self.start + 1] | joint[self.start + 1] & solid[self.start]
        joint = self._padded(self._is(".-@"))
        self._cut_right = self._alnum[self.end + 2] | joint[self.end + 2] & self._alnum[self.end + 3]

    def _is(self, test: str | Callable[[str], bool]) -> np.ndarray:
        """Whether each character is in a string or passes a test."""
        return np.array([c in test if isinstance(test, str) else test(c) for c in self._kinds], bool)[self._at]

    @staticmethod
    def _padded(flags: np.ndarray) -> np.ndarray:
        return np.pad(flags, 2)

    def parts(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The runs (first token, token after the last) in order, and their features, for some thousand first tokens at a time."""
        for k in range(0, len(self._first), PART):
            first = self._first[k : k + PART]
            last = first[:, None] + np.arange(LONGEST)
            inside = last < self.size
            last = np.minimum(last, self.size - 1)
            row, col = np.nonzero(inside & self._word_ends[last] & (self._signs[last + 1] > self._signs[first][:, None]))
            if len(row):
                runs = np.stack([first[row], last[row, col] + 1], axis=1)
                yield runs, self._features(runs)

    def _features(self, runs: np.ndarray) -> np.ndarray:
        i, j = runs.T
        start, end = self.start[i], self.end[j - 1]
        x = np.zeros((len(runs), len(_NAMES)), np.float32)
        every = np.arange(len(runs))
        before, after = self._digits[start], self._digits[end]
        n, groups = after - before, self._groups[j] - self._groups[i]
        x[every, _FEATURE["digits 0"] + np.searchsorted((0, 6, 8, 11, 15), n)] = 1
        x[every, _FEATURE["groups 0"] + np.searchsorted((0, 1, 2, 4), groups)] = 1
        parity = (after + 1) % 2
        valid, card = (self._sums[parity, after] - self._sums[parity, before]) % 10 == 0, (n >= 12) & (n <= 19)
        x[:, _FEATURE["luhn"]], x[:, _FEATURE["no luhn"]] = card & valid, card & ~valid
        held = {name: count[end] - count[start] for name, count in self._counts.items()}
        for name in ("dots", "dashes or blanks", "brackets", "plus"):
            x[:, _FEATURE[name]] = held[name] > 0
        x[:, _FEATURE["no at"]], x[:, _FEATURE["at"]] = held["at"] == 0, held["at"] > 0
        x[:, _FEATURE["letters"]] = (held["at"] == 0) & (held["letters"] > 0)
        for r in np.flatnonzero(held["at"] == 1).tolist():
            if _ADDRESS.fullmatch(self.text, start[r], end[r]):
                x[r, _FEATURE["at"]], x[r, _FEATURE["name at domain"]] = 0, 1
        x[:, _FEATURE["four bytes"]] = (groups == 4) & (self._bytes[j] - self._bytes[i] == 4) & (held["dots"] == 3)
        x[:, _FEATURE["cut left"]], x[:, _FEATURE["cut right"]] = self._cut_left[i], self._cut_right[j - 1]
        letters, near = self._counts["letters"], np.maximum(start - MARGIN, 0)
        told = np.flatnonzero(letters[start] > letters[near])
        for at in np.unique(start[told]).tolist():
            words = _WORD.findall(self.text[max(0, at - MARGIN) : at].lower())
            for k in _CUES if words else ():
                if words[-1] in _CUES[k].split():
                    x[np.searchsorted(start, at) : np.searchsorted(start, at, "right"), _FEATURE[f"cue {k}"]] = 1
        return x

    def best(self, weights: np.ndarray) -> list[Span]:
        """The spans of the best split into runs and single other tokens, which score 0."""
        ending: dict[int, list[tuple[float, int, int]]] = {}
        for runs, x in self.parts():
            scores = x @ weights
            value = scores.max(axis=1)
            good = np.flatnonzero(value > 0)  # others never beat leaving their tokens out
            for (i, j), v, k in zip(runs[good].tolist(), value[good].tolist(), scores[good].argmax(axis=1).tolist(), strict=True):
                ending.setdefault(j, []).append((v, i, k))
        if not ending:
            return []
        total, taken = [0.0] * (self.size + 1), {}
        for j in range(1, self.size + 1):
            total[j] = total[j - 1]
            for v, i, k in ending.get(j, ()):
                if total[i] + v > total[j]:
                    total[j], taken[j] = total[i] + v, (i, k)
        found, j = [], self.size
        while j > 0:
            if j in taken:
                i, k = taken[j]
                found.append((int(self.start[i]), k, int(self.end[j - 1])))
                j = i
            else:
                j -= 1
        return found[::-1]

    def expected(self, runs: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """The probability of each of all ``runs`` with each kind, over all splits."""
        whole = np.logaddexp.reduce(scores, axis=1)
        ending: list[list[int]] = [[] for _ in range(self.size + 1)]
        for r, j in enumerate(runs[:, 1].tolist()):
            ending[j].append(r)
        first = runs[:, 0].tolist()
        ahead, after = np.zeros(self.size + 1), np.full(self.size + 1, -np.inf)
        for j in range(1, self.size + 1):
            ahead[j] = np.logaddexp.reduce([ahead[j - 1], *(ahead[first[r]] + whole[r] for r in ending[j])])
        after[self.size] = 0
        for j in range(self.size, 0, -1):
            after[j - 1] = np.logaddexp(after[j - 1], after[j])
            for r in ending[j]:
                after[first[r]] = np.logaddexp(after[first[r]], after[j] + whole[r])
        return np.exp(ahead[runs[:, 0], None] + scores + after[runs[:, 1], None] - ahead[self.size])


def fit_field(texts: list[str], rounds: int = 6) -> np.ndarray:
    """Weights by feature and kind that make the patterns' findings in ``texts`` likely, by stochastic gradient ascent.

    A row of ones that no feature uses would shift all runs alike, so the offset is
    left to the digit counts, of which every run has one.
    """
    weights = np.zeros((len(_NAMES), len(KINDS)), np.float64)
    weights[:6] = -2.0
    known = []
    for text in texts:
        lattice = Lattice(text)
        parts = list(lattice.parts())
        if parts:
            runs, x = (np.concatenate(p) for p in zip(*parts, strict=True))
            spans = {(a, b): k for a, k, b in base_spans(text)}
            truth = np.zeros((len(runs), len(KINDS)))
            for r, edge in enumerate(zip(lattice.start[runs[:, 0]].tolist(), lattice.end[runs[:, 1] - 1].tolist(), strict=True)):
                if edge in spans:
                    truth[r, spans[edge]] = 1
            known.append((x, truth, lattice, runs))
    plain = np.ones(len(_NAMES), np.float32)
    plain[_FEATURE["plus"]] = 0
    for step in range(rounds):
        for i, (x, truth, lattice, runs) in enumerate(known):
            seen = x * plain if (i + step) % 2 else x
            weights += 0.3 / (1 + step) * (seen.T @ (truth - lattice.expected(runs, seen @ weights)) - 1e-3 * weights)
    return weights


def field_spans(text: str, weights: np.ndarray) -> list[Span]:
    """What the field finds in ``text``."""
    found = []
    for start, end in places(text):
        found += [(a + start, k, b + start) for a, k, b in Lattice(text[start:end]).best(weights)]
    return found


def apart(spans: list[Span], others: list[Span]) -> list[Span]:
    """Those of ``spans`` that share no character with one of ``others``, which are sorted by start."""
    starts, reach = [o[0] for o in others], list(accumulate((o[2] for o in others), max, initial=0))
    return [s for s in spans if reach[bisect_left(starts, s[2])] <= s[0]]


def _written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in spans)


def find_personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The personal data in each text of ``docs``.

    Returns per row: doc_id, base (what the patterns find) and spans (that and what
    the field adds where no pattern matched), each written ``kind:start:end`` in code
    points with the end exclusive, joined by commas, and the number of base spans of
    each kind.  Null and empty texts have none.  Repeated rows are each reported.
    """
    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    spots = map_texts(source, lambda texts: [[[t[a:b] for a, b in places(t) if b - a <= 200] for t in texts]], "spots array<string>", [])
    sample = spots.select(F.explode("spots").alias("spot")).distinct().orderBy(F.xxhash64("spot"), "spot").limit(TRAINING_PLACES)
    weights = fit_field([r.spot for r in sample.collect()])

    def find(texts: list[str]) -> list:
        rows = []
        for t in texts:
            base = base_spans(t)
            more = apart(field_spans(t, weights), base)
            rows.append((*(sum(s[1] == k for s in base) for k in range(len(KINDS))), _written(base), _written(sorted(base + more))))
        return list(zip(*rows, strict=True))

    return map_texts(source, find, "n_email long, n_ip long, n_card long, n_phone long, base string, spans string", ["doc_id"])


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """The personal data in every document."""
    found = find_personal_data(read_table(spark, base_dir, "documents"))
    counts = [f"n_{k}" for k in KINDS]
    return found.select("doc_id", *counts, F.sha2("base", 256).alias("base_sha256"), "spans")
