"""Allow and block rules for web addresses, all matched in one pass over each address.

Rules are globs over ``host/path``.  Their characters are laid out one after another
as the bits of a few machine words.  For each character of an address, one shift and
two masks move the matches of all rules on by one place (Shift-And; Baeza-Yates and
Gonnet 1992, with wildcards as in Navarro and Raffinot 2002), so the work hardly
depends on how many rules there are.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hostelry.llm.common import map_texts, read_table

#: What each site's pages are: a host, which stands for its subdomains too, and the start of a path.
SITES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}

#: Addresses that seldom hold an article: advertising and tracking hosts, accounts, carts, searches, feeds and files.
PAGES = {pattern: "block" for pattern in (
    "ad.*/**", "ads.*/**", "ads-*/**", "*.ads.*/**", "*.ads-*/**", "*-ads.*/**", "adserver*/**", "*.adserver*/**",
    "track.*/**", "tracker.*/**", "*.track.*/**", "*-track.*/**", "*tracking.*/**", "*analytics.*/**",
    "*/**/login**", "*/login**", "*/**/signup**", "*/signup**", "*/**/register**", "*/register**", "*/**/cart**", "*/cart**",
    "*/**/checkout**", "*/checkout**", "*/search**", "*/**/search/**", "*/tag/**", "*/tags/**", "*/wp-admin/**", "*/wp-login**",
    "*/**/feed/", "*/**.rss", "*/**.xml", "*/**.json", "*/**.css", "*/**.js", "*/**.jpg", "*/**.jpeg", "*/**.png", "*/**.gif",
    "*/**.svg", "*/**.webp", "*/**.ico", "*/**.mp3", "*/**.mp4", "*/**.avi", "*/**.mov", "*/**.zip", "*/**.gz", "*/**.exe",
)}

#: Addresses that are matched at once.
_ROWS = 4096
_BYTES = np.arange(256)
_FOLLOWS = (_BYTES & 0xC0) == 0x80  # bytes of a character after its first one
_ANY, _IN_PART = np.ones(256, bool), _BYTES != ord("/")


def site_globs(site: str) -> tuple[str, str]:
    """The globs of a host with its subdomains and the start of a path."""
    return f"{site}**", f"*.{site}**"


class GlobAutomaton:
    """Many globs as one bit-parallel automaton.

    ``**`` stands for any characters, ``*`` for any but a slash, and ``?`` for one character that is no slash; others
    stand for themselves.  A glob has to match the whole address.
    """

    def __init__(self, globs: Sequence[str]) -> None:
        moves: list[np.ndarray] = []  # for each bit, the bytes with which its place is entered, and those that leave it set
        stays: list[np.ndarray] = []
        self.starts, self.ends = [], []
        for glob in globs:
            self.starts.append(len(moves))
            moves.append(np.zeros(256, bool))
            stays.append(np.zeros(256, bool))
            raw, i = glob.encode("utf-8", "replace"), 0
            while i < len(raw):
                if raw[i] == ord("*"):
                    wide = raw[i : i + 2] == b"**"
                    stays[-1] = stays[-1] | (_ANY if wide else _IN_PART)
                    i += 1 + wide
                    continue
                one = raw[i] == ord("?")
                moves.append(_IN_PART & ~_FOLLOWS if one else _BYTES == raw[i])
                stays.append(_FOLLOWS if one else np.zeros(256, bool))
                i += 1
            self.ends.append(len(moves) - 1)
        self.words = -(-max(1, len(moves)) // 64)
        self.moves, self.stays = self._masks(moves), self._masks(stays)
        first = np.zeros(self.words * 64, np.uint8)
        first[self.starts] = 1
        self.first = np.packbits(first, bitorder="little").view(np.uint64)

    def _masks(self, bits: list[np.ndarray]) -> np.ndarray:
        """A mask of all places for each byte."""
        table = np.zeros((256, self.words * 64), np.uint8)
        if bits:
            table[:, : len(bits)] = np.stack(bits, axis=1)
        return np.packbits(table, axis=1, bitorder="little").view(np.uint64)

    def first_matches(self, texts: Sequence[str]) -> np.ndarray:
        """For each text the number of the first glob that matches it, or -1."""
        found = np.full(len(texts), -1)
        raw = [t.encode("utf-8", "replace") for t in texts]
        longest_first = sorted(range(len(raw)), key=lambda i: -len(raw[i]))
        for a in range(0, len(raw), _ROWS):
            rows = longest_first[a : a + _ROWS]
            found[rows] = self._run([raw[i] for i in rows])
        return found

    def _run(self, raw: list[bytes]) -> np.ndarray:
        """``first_matches`` of texts of falling length: those that still have a character are the first rows."""
        lengths = np.array([len(r) for r in raw])
        starts, joined = np.cumsum(lengths) - lengths, np.frombuffer(b"".join(raw), np.uint8)
        state = np.repeat(self.first[None], len(raw), axis=0)
        n = len(raw)
        for i in range(lengths[0]):
            while lengths[n - 1] <= i:
                n -= 1
            byte, now = joined[starts[:n] + i], state[:n]
            shifted = now << np.uint64(1)
            shifted[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:n] = shifted & self.moves[byte] | now & self.stays[byte]
        ended = np.unpackbits(state.view(np.uint8), axis=1, bitorder="little")[:, self.ends]
        return np.where(ended.any(axis=1), ended.argmax(axis=1), -1) if self.ends else np.full(len(raw), -1)


def judge_urls(pages: DataFrame, keep: Sequence[str], url: str = "url", sites: Mapping[str, str] = SITES,
               globs: Mapping[str, str] = PAGES, otherwise: str = "allow") -> DataFrame:
    """The columns ``keep`` of ``pages`` with host, path, rule, pattern and verdict of each address.

    The longest of ``sites`` that fits an address decides (``rule``); without one, the longest of ``globs`` does
    (``pattern``), and without that ``otherwise`` holds.  A port is part of the host.  Query and fragment are not looked
    at.  An address that is null or has no ``://`` has an empty host and path and fits no site.  Repeated rows are each
    judged.  Other columns are not read.
    """
    rules = [(site, None, verdict, g) for site, verdict in sorted(sites.items(), key=lambda x: (-len(x[0]), x)) for g in site_globs(site)]
    rules += [(None, g, verdict, g) for g, verdict in sorted(globs.items(), key=lambda x: (-len(x[0]), x))]
    automaton = GlobAutomaton([r[3] for r in rules])
    outcomes = [*(r[:3] for r in rules), (None, None, otherwise)]  # -1 is the last one

    def judge(addresses: list[str]) -> list:
        at = pa.array(automaton.first_matches(addresses) % len(outcomes))
        return [pa.array([o[i] for o in outcomes], pa.string()).take(at) for i in range(3)]

    def part(i: int) -> Column:
        return F.coalesce(F.regexp_extract(F.col(f"`{url}`"), r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))

    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    split = pages.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"), F.translate(part(1), letters, letters.lower()).alias("host"),
                         part(2).alias("path"))
    judged = map_texts(split.withColumn("address", F.concat("host", "path")), judge, "rule string, pattern string, verdict string",
                       ["row", "host", "path"], "address")
    return judged.select("row.*", "host", "path", "rule", "pattern", "verdict")


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The verdict on the address of every page."""
    return judge_urls(read_table(spark, base_dir, "pages"), ["page_id"])
