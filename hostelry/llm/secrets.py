"""Credentials in texts, with parts of one linked when they stand near each other.

Some strings give themselves away: a value assigned to a password, an access key
id, a long hexadecimal run.  Others (a user name, an unlabelled key, a server
address) are harmless alone and a credential together.  These weak parts are
reported only where the complementary parts lie within one scope.

Everything here is a Spark column expression.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hostelry.llm.common import read_table

#: Characters that may lie between two parts of one credential.
SCOPE = 200
MASK = "[SECRET]"


@dataclass(frozen=True)
class Kind:
    """A kind of part: matches of ``pattern`` whose ``group`` has at least ``least`` characters.

    Only texts with the ``sign`` named here can hold one; it is far cheaper to look for.
    """

    name: str
    sign: str
    pattern: str
    group: int = 0
    least: int = 1


SIGNS = {
    "assigned": lambda text: text.contains("=") | text.contains(":"),
    "access key": lambda text: text.contains("AKIA"),
    "long run": lambda text: text.rlike("[A-Za-z0-9+/]{24}"),
}
#: Reported wherever they stand.
BASE = (
    Kind("assign", "assigned", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Kind("access", "access key", r"AKIA[A-Z0-9]{16,}"),
    Kind("hex", "long run", r"[0-9a-f]{24,}"),
)
#: Reported only together.  Their names may follow an underscore, as in DB_USER.
WEAK = (
    Kind("identifier", "assigned", r"""(?i)(?<![A-Za-z0-9])(?:user|username|user_?id|login|account|client_?id|access_?key_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9._@+-]{3,}"""),
    Kind("key", "assigned", r"""(?i)(?<![A-Za-z0-9])(?:pass|pwd|pin|auth|credentials?|private_?key)["']?\x20*[:=]\x20*["']?[^\s"',;]{4,}"""),
    Kind("bare", "long run", r"(?<![A-Za-z0-9+/=])(?=[A-Za-z+/]*[0-9])(?=[a-z0-9+/]*[A-Z])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])"),
    Kind("endpoint", "assigned", r"""(?i)(?<![A-Za-z0-9])(?:https?|ftp|ssh|amqp|redis|mongodb|mysql|postgres(?:ql)?|jdbc:[a-z]+)://[^\s"'<>]+|(?<![A-Za-z0-9])(?:host|hostname|server|endpoint)["']?\x20*[:=]\x20*["']?[A-Za-z0-9.-]{4,}"""),
)
#: The kinds that name an account, and those that open it.
NAMES, KEYS = ("identifier", "access"), ("assign", "hex", "key", "bare")
#: Items in the short arrays of a pass over many.
STRETCH = 64

_ORDER = [k.name for k in (*BASE, *WEAK)]
_BASE_NAMES = [k.name for k in BASE]
_SPAN = "struct<start: int, rank: int, stop: int>"
_SPANS = f"array<{_SPAN}>"
_FAR = 2**30


def _matches(text: Column, kind: Kind) -> Column:
    """The matches of a kind, the text between them and the groups that must be long enough."""
    pattern = F.lit(kind.pattern)
    return F.when(F.col(f"`{kind.sign}`") & text.rlike(kind.pattern), F.struct(
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("found"),
        F.split(text, kind.pattern, -1).alias("gaps"),
        F.regexp_extract_all(text, pattern, F.lit(kind.group)).alias("value")))


def _scanned(items: Column, start: Column, step: Callable[[Column, Column], tuple[Column, Column]], kind: str) -> Column:
    """What ``step`` makes of each item in turn, as an array of ``kind``; it gets a state and an item and returns the next state too.

    Appending to an array copies it.  So results are gathered in short arrays, which are then joined.
    """
    def one(now: Column, item: Column) -> Column:
        state, made = step(now["state"], item)
        return F.struct(state.alias("state"), F.array_append(now["made"], made).alias("made"))

    def stretch(now: Column, part: Column) -> Column:
        begin = F.struct(now["state"].alias("state"), F.array().cast(f"array<{kind}>").alias("made"))
        return F.aggregate(part, begin, one, lambda end: F.struct(end["state"].alias("state"), F.array_append(now["made"], end["made"]).alias("made")))

    begin = F.struct(start.alias("state"), F.array().cast(f"array<array<{kind}>>").alias("made"))
    return F.flatten(F.aggregate(_stretches(items), begin, stretch, lambda end: end["made"]))


def _stretches(items: Column) -> Column:
    """``items`` in arrays of at most ``STRETCH``."""
    def cut(known: Column) -> Column:
        numbers = F.sequence(F.lit(0), F.floor(F.greatest(F.size(known) - 1, F.lit(0)) / STRETCH).cast("int"))
        return F.transform(numbers, lambda i: F.slice(known, i * STRETCH + 1, STRETCH))

    # An expression within a function is worked out for each of its items; as an item itself it is worked out once.
    return F.transform(F.array(items), cut)[0]


def _spans(matches: Column, kind: Kind) -> Column:
    """Where the matches lie: each starts after all gaps and matches before it."""
    def place(at: Column, m: Column) -> tuple[Column, Column]:
        start = at + F.char_length(m["gaps"])
        stop = start + F.char_length(m["found"])
        span = F.struct(start.alias("start"), F.lit(_ORDER.index(kind.name)).alias("rank"), stop.alias("stop"))
        return stop, F.when(F.char_length(m["value"]) >= kind.least, span)

    parts = F.arrays_zip(matches["found"].alias("found"), F.slice(matches["gaps"], 1, F.size(matches["found"])).alias("gaps"),
                         matches["value"].alias("value"))
    return F.when(matches.isNotNull(), F.array_compact(_scanned(parts, F.lit(0), place, _SPAN))).otherwise(F.array().cast(_SPANS))


def _is(span: Column, names: Sequence[str]) -> Column:
    return span["rank"].isin([_ORDER.index(n) for n in names])


def _within(spans: Column, names: Sequence[str], scope: int) -> Column:
    """For each of the sorted ``spans``, whether one of the kinds ``names`` lies less than ``scope`` characters from it.

    Of those that start before a span, the one that reaches furthest is the nearest; of those that start
    after it, the first.  So one pass each way looks at every span once.
    """
    before = _scanned(spans, F.lit(-_FAR), lambda reach, s: (
        F.when(_is(s, names), F.greatest(reach, s["stop"])).otherwise(reach), s["start"] - reach < scope), "boolean")
    after = _scanned(F.reverse(spans), F.lit(_FAR), lambda first, s: (
        F.when(_is(s, names), s["start"]).otherwise(first), first - s["stop"] < scope), "boolean")
    return F.transform(F.arrays_zip(before.alias("a"), F.reverse(after).alias("b")), lambda x: x["a"] | x["b"])


def _linked(spans: Column) -> Column:
    """The base spans, and the weak ones that stand near their complements."""
    near = F.arrays_zip(spans.alias("span"), _within(spans, NAMES, SCOPE + 1).alias("name"), _within(spans, KEYS, SCOPE + 1).alias("key"))

    def counts(x: Column) -> Column:
        return (_is(x["span"], _BASE_NAMES) | _is(x["span"], ["identifier"]) & x["key"] | _is(x["span"], ["key", "bare"]) & x["name"]
                | _is(x["span"], ["endpoint"]) & x["key"] & x["name"])

    return F.transform(F.filter(near, counts), lambda x: x["span"])


def with_secret_spans(df: DataFrame, text: str, base: str, spans: str) -> DataFrame:
    """``df`` with two more columns: the spans of the base kinds, and all spans; both sorted by start and kind."""
    kinds, body = (*BASE, *WEAK), F.coalesce(F.col(f"`{text}`"), F.lit(""))
    signed = df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row"), body.alias("body"),
                       *[sign(body).alias(name) for name, sign in SIGNS.items()])
    found = signed.select("row", *[_matches(F.col("body"), k).alias(k.name) for k in kinds])
    placed = found.select("row", F.array_sort(F.concat(*[_spans(F.col(k.name), k) for k in BASE])).alias("base"),
                          F.concat(*[_spans(F.col(k.name), k) for k in WEAK]).alias("weak"))
    both = F.array_sort(F.concat("base", "weak"))
    # A weak part that overlaps a base one is the same string.
    apart = F.filter(F.arrays_zip(both.alias("span"), _within(both, _BASE_NAMES, 0).alias("hit")), lambda x: _is(x["span"], _BASE_NAMES) | ~x["hit"])
    linked = _linked(F.transform(apart, lambda x: x["span"]))
    return placed.select("row.*", F.col("base").alias(base), F.when(F.size("weak") > 0, linked).otherwise(F.col("base")).alias(spans))


def _written(spans: str) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = F.array(*[F.lit(n) for n in _ORDER])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["rank"] + 1), s["start"].cast("string"), s["stop"].cast("string"))), ",")


def scan_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The secrets in each text of ``docs``.

    Returns per row: doc_id, n_assign, n_access, n_hex, base_sha256 (of the
    written base spans) and spans (all, as ``kind:start:end`` in code points, the
    end exclusive).  Null and empty texts have none.  Repeated rows are each
    reported.  Other columns are not read.
    """
    found = with_secret_spans(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), "text", "base", "all")

    def count(kind: Kind) -> Column:
        rank = _ORDER.index(kind.name)
        return F.size(F.filter("base", lambda s: s["rank"] == rank)).cast("long").alias(f"n_{kind.name}")

    return found.select("doc_id", *map(count, BASE), F.sha2(_written("base"), 256).alias("base_sha256"), _written("all").alias("spans"))


def masked(text: Column, spans: Column) -> Column:
    """``text`` with each of the sorted ``spans``, or run of overlapping ones, replaced by a mask."""
    def between(at: Column, s: Column) -> tuple[Column, Column]:
        gap = F.struct(at.alias("start"), s["start"].alias("stop"))
        return F.greatest(at, s["stop"]), F.when(s["start"] >= at, gap)

    end = F.array_max(F.transform(spans, lambda s: s["stop"]))
    gaps = F.concat(F.array_compact(_scanned(spans, F.lit(0), between, "struct<start: int, stop: int>")),
                    F.array(F.struct(end.alias("start"), F.char_length(text).alias("stop"))))

    def cut(part: Column) -> Column:
        # The place of a character is counted from the start of a string, so gaps are cut from a short piece of the text.
        first, last = part[0]["start"], F.element_at(part, -1)["stop"]
        piece = F.struct(F.substring(text, first + 1, last - first).alias("text"), first.alias("at"))
        return F.transform(F.array(piece), lambda p: F.transform(
            part, lambda g: F.substring(p["text"], g["start"] - p["at"] + 1, g["stop"] - g["start"])))[0]

    return F.when(F.size(spans) > 0, F.array_join(F.flatten(F.transform(_stretches(gaps), cut)), MASK)).otherwise(text)


def mask_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the secrets in its texts masked; all rows and columns stay, null texts too."""
    base, spans = (next(n for n in (f"{c}{'_' * i}" for i in range(99)) if n.lower() not in {x.lower() for x in docs.columns})
                   for c in ("_base", "_spans"))
    found = with_secret_spans(docs, text, base, spans)
    return found.select(*[masked(F.col(f"`{c}`"), F.col(spans)).alias(c) if c == text else F.col(f"`{c}`") for c in docs.columns])


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """The secrets in every document."""
    return scan_secrets(read_table(spark, base_dir, "documents"))
