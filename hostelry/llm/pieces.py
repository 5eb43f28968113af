"""SentencePiece encoding: the best-scored split of a text into pieces, and back.

The vocabulary is a double-array trie over the bytes of its pieces, in which the
whitespace marker is a blank.  A text is cut before each run of blanks, since no
piece crosses such a place, and every distinct part of a batch is split once, by
the Viterbi algorithm over all parts at the same time.  Bytes that no piece
covers become byte pieces, so every text can be encoded and comes back unchanged.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostelry.llm.common import map_texts, read_table

MARKER = "▁"
#: What a byte piece scores below the least likely piece.
BYTE_PENALTY = 10.0

_PART = re.compile(r" *[^ ]+| +")


class Trie:
    """A double-array trie: from state s, byte c leads to base[s] + c if check there is s."""

    def __init__(self, words: dict[bytes, int]) -> None:
        children: list[dict[int, int]] = [{}]
        values = [-1]
        for word, value in words.items():
            node = 0
            for c in word:
                if c not in children[node]:
                    children[node][c] = len(children)
                    children.append({})
                    values.append(-1)
                node = children[node][c]
            values[node] = value
        size = 1024 + 256 * (1 + sum(len(c) > 1 for c in children)) + len(children)
        self.base, self.check = np.zeros(size, np.int32), np.full(size, -1, np.int32)
        self.value = np.full(size, -1, np.int32)
        self.value[0], self.check[0] = values[0], -2
        used, free, tail, at, last = bytearray(size), 257, 1, {0: 0}, 0
        used[0] = 1
        queue = [0]
        for node in queue:
            if not (below := children[node]):
                continue
            # Single children fill the gaps; the search for larger families goes on where the last one ended.
            while used[free]:
                free += 1
            base = max(1, free - min(below)) if len(below) == 1 else tail
            while any(used[base + c] for c in below):
                base += 1
            tail = tail if len(below) == 1 else base
            state = at.pop(node)
            self.base[state] = base
            for c, child in below.items():
                used[base + c] = 1
                self.check[base + c], self.value[base + c] = state, values[child]
                at[child] = base + c
            last = max(last, base)
            queue.extend(below.values())
        for name in ("base", "check", "value"):
            setattr(self, name, getattr(self, name)[: last + 256].copy())


class Pieces:
    """A vocabulary of pieces with log scores.

    ``pieces`` and ``scores`` are listed by id; ``byte_ids`` holds the id of the
    piece of each of the 256 bytes.  Control pieces are null.
    """

    def __init__(self, pieces: list[str | None], scores: list[float], byte_ids: list[int]) -> None:
        raw = [p.replace(MARKER, " ").encode() if p else b"" for p in pieces]
        self.trie = Trie({p: i for i, p in enumerate(raw) if p})
        self.longest = max(map(len, raw))
        self.inner_blanks = any(re.search(r"[^ ] ", p.replace(MARKER, " ")) for p in pieces if p)
        self.byte_ids = np.array(byte_ids, np.int32)
        self.scores = np.array([*scores, -np.inf], np.float32)
        self.scores[self.byte_ids] = min(scores) - BYTE_PENALTY
        for b, i in enumerate(byte_ids):
            raw[i] = bytes([b])
        self.is_byte = np.isin(np.arange(len(raw)), self.byte_ids)
        self.bytes = np.frombuffer(b"".join(raw), np.uint8)
        self.lengths = np.array([len(p) for p in raw], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths

    @classmethod
    def from_model(cls, path: str) -> Pieces:
        """The vocabulary of a SentencePiece model file.

        A model trained by merges lists their order instead of log scores.  Its
        pieces then get those of Zipf's law: the piece of rank r has a
        probability in proportion to 1 / r.
        """
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        special = {i for i in ids if model.is_control(i) or model.is_unknown(i) or model.is_unused(i)}
        byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        scores = [model.get_score(i) for i in ids]
        if all(s == int(s) for s in scores):
            rank = 1 - np.array(scores)
            scores = (-np.log(rank) - np.log((1 / rank).sum())).tolist()
        pieces = [None if i in special or model.is_byte(i) else model.id_to_piece(i) for i in ids]
        return cls(pieces, scores, byte_ids)

    def _ends(self, text: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each place after a byte and each length, the id of the piece that ends there, or -1; and whether pieces cross it."""
        ids = np.full((len(text) + 1, self.longest), -1, np.int32)
        crossed = np.zeros(len(text) + 2, np.int32)
        ids[1:, 0] = self.byte_ids[text]
        start = np.arange(len(text))
        state = np.zeros(len(text), np.int32)
        for n in range(self.longest):
            inside = start + n < stop[start]
            start, state = start[inside], state[inside]
            following = self.trie.base[state] + text[start + n]
            real = self.trie.check[following] == state
            start, state = start[real], following[real]
            value = self.trie.value[state]
            full = value >= 0
            ids[start[full] + n + 1, n] = value[full]
            crossed[start[full] + 1] += 1
            crossed[start[full] + n + 1] -= 1
        return ids, np.cumsum(crossed)[:-1] > 0

    def split(self, parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The piece ids of all parts in a row, and how many each part has."""
        size = np.array([len(p) for p in parts], np.int64)
        text = np.frombuffer(b"".join(parts), np.uint8)
        begin = np.cumsum(size) - size
        ids, crossed = self._ends(text, np.repeat(begin + size, size))
        # What lies between places that no piece crosses is split on its own, so a long text without blanks is many short parts.
        crossed[begin[size > 0]] = False
        part_begin, begin = begin, np.flatnonzero(~crossed[:-1])
        size = np.diff(np.append(begin, len(text)))
        best = np.zeros(len(text) + 1, np.float32)
        taken = np.zeros(len(text) + 1, np.int16)
        order = np.argsort(-size, kind="stable")
        first, longest_first = begin[order], -size[order]
        back = np.arange(self.longest)
        # Places are offsets in the joined text, so a part's own start counts as 0 whatever ended there before it.
        for n in range(1, int(size.max(initial=0)) + 1):
            start = first[: np.searchsorted(longest_first, -n, "right")]
            reach = min(n, self.longest)
            before = (start + n - 1)[:, None] - back[:reach]
            total = self.scores[ids[start + n, :reach]]
            total += np.where(before == start[:, None], 0, best[before])
            choice = total.argmax(axis=1)
            rows = np.arange(len(start))
            best[start + n] = total[rows, choice]
            taken[start + n] = choice + 1
        ends = np.zeros(len(text) + 1, bool)
        place, floor = begin + size, begin
        while len(place):
            ends[place] = True
            place = place - taken[place]
            going = place > floor
            place, floor = place[going], floor[going]
        at = np.flatnonzero(ends)
        upto = np.concatenate([np.cumsum(ends), [0]])
        part_end = part_begin + np.array([len(p) for p in parts], np.int64)
        return ids[at, taken[at] - 1], upto[part_end] - upto[part_begin]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The piece ids of all texts in a row, and how many each text has."""
        known: defaultdict[str, int] = defaultdict(count().__next__)
        which, parts_of = [], []
        for text in texts:
            whole = f" {text}" if text else ""
            parts = [whole] * bool(text) if self.inner_blanks else _PART.findall(whole)
            which.extend(map(known.__getitem__, parts))
            parts_of.append(len(parts))
        ids, counts = self.split([p.encode("utf-8", "replace") for p in known])
        which = np.array(which, np.int64)
        offsets = np.cumsum(counts) - counts
        ids = ids[_ranges(offsets[which], counts[which])]
        upto = np.concatenate([[0], np.cumsum(counts[which])])
        text_ends = np.concatenate([[0], np.cumsum(parts_of)]).astype(np.int64)
        return ids, np.diff(upto[text_ends])

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[str]:
        """The texts of piece ids: markers become blanks, and the one before the text goes."""
        raw = self.bytes[_ranges(self.starts[ids], self.lengths[ids])].tobytes()
        upto = np.concatenate([[0], np.cumsum(self.lengths[ids])])
        ends = upto[np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)].tolist()
        return [raw[a + 1 : b].decode("utf-8", "replace") for a, b in zip(ends[:-1], ends[1:], strict=True)]


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one after the other."""
    shift = starts - (np.cumsum(sizes) - sizes)
    return np.repeat(shift, sizes) + np.arange(int(sizes.sum()))


def encode_texts(docs: DataFrame, model_path: str, keep: list[str], text: str = "text") -> DataFrame:
    """The columns ``keep`` of ``docs`` with piece_ids, n_pieces, n_byte_pieces and restored.

    ``restored`` says whether decoding gives back the very text.  Null and empty
    texts have no pieces.  Repeated rows are each encoded.  The vocabulary, whose size does not depend on the
    documents, is read on the driver and sent to every executor.
    """
    model = docs.sparkSession.sparkContext.broadcast(Pieces.from_model(model_path))

    def encode(texts: list[str]) -> list:
        pieces = model.value
        made = []
        for i in range(0, len(texts), 500):
            part = texts[i : i + 500]
            ids, counts = pieces.encode(part)
            raw = np.concatenate([[0], np.cumsum(pieces.is_byte[ids])])
            ends = np.concatenate([[0], np.cumsum(counts)])
            same = [a == b for a, b in zip(pieces.decode(ids, counts), part, strict=True)]
            made.append((ids, counts, np.diff(raw[ends]), same))
        ids, counts, raw, same = (np.concatenate(x) for x in zip(*made, strict=True))
        ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
        return [pa.ListArray.from_arrays(ends, ids.astype(np.int32)), counts, raw, same.astype(bool)]

    return map_texts(docs, encode, "piece_ids array<int>, n_pieces long, n_byte_pieces long, restored boolean", keep, text)


def default_model() -> str:
    """The vocabulary with byte pieces in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """The pieces of every document."""
    return encode_texts(read_table(spark, base_dir, "documents"), default_model(), ["doc_id"])
