"""Packing tokenised documents into fixed windows by best-fit decreasing.

Each document is a run of token ids with an end id. Documents longer than a window are first cut
into full windows. What is left over is taken from the longest to the shortest and put where it
fits tightest: a segment tree over remaining capacity finds the smallest gap that is large enough.

Packing happens where the tokens are, in blocks of bounded size, so no tokens are shuffled. Pieces
of windows that are still rather empty wait for the next block; if too many wait, they are cut to
fill windows exactly. At the end of a partition the
emptiest windows are cut at powers of two, sizes that need no padding.

Null and empty texts are packed as their end id alone. Every row is packed, repeated rows too;
further columns aren't used.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


#: White-space characters other than space and line feed, and how those two can touch.
_OTHER_SPACE = [chr(c) for c in range(0x3001) if chr(c).isspace() and chr(c) not in " \n"]
_TOUCHING = ("  ", " \n", "\n ", "\n\n")


class GapTree:
    """Open windows by remaining capacity, in a segment tree over the capacities."""

    def __init__(self, capacity: int) -> None:
        self.size = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.size)
        self.windows: list[list[int]] = [[] for _ in range(self.size)]

    def _change(self, gap: int, by: int) -> None:
        at = gap + self.size
        while at:
            self.count[at] += by
            at >>= 1

    def put(self, window: int, gap: int) -> None:
        self.windows[gap].append(window)
        self._change(gap, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return a window with the smallest gap of at least ``need``, and its gap."""
        at = need + self.size
        if not self.count[at]:
            # Up to the first ancestor with something to its right, then down to its smallest gap.
            while at > 1 and (at & 1 or not self.count[at + 1]):
                at >>= 1
            if at <= 1:
                return None
            at += 1
            while at < self.size:
                at = 2 * at if self.count[2 * at] else 2 * at + 1
        gap = at - self.size
        self._change(gap, -1)
        return self.windows[gap].pop(), gap


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[list[int]]:
    """Windows as lists of indexes into ``lengths``; none holds more than ``capacity``."""
    tree, windows = GapTree(capacity), []
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        found = tree.take(lengths[i])
        if found is None:
            found = (len(windows), capacity)
            windows.append([])
        window, gap = found
        windows[window].append(i)
        if gap > lengths[i]:
            tree.put(window, gap - lengths[i])
    return windows


class WordEncoder:
    """Token ids of texts, word by word, remembering the words seen.

    The tokenizer never joins a space to a visible character before it, nor a lone line feed to
    either neighbour, so a text can be cut there without changing its ids. Words repeat a lot, and
    looking them up is several times faster than encoding them again.
    """

    def __init__(self, tokenizer_file: str, remember: int = 1_000_000) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.remember = remember
        self.known: dict[str, bytes] = {}
        self.line_feed = self._ids("\n")

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype="<u4")

    @staticmethod
    def _cut(text: str) -> list[str]:
        if not any(pair in text for pair in _TOUCHING) and not any(c in text for c in _OTHER_SPACE):
            parts: list[str] = []
            for line in text.split("\n"):
                first, *rest = line.split(" ")
                parts += ["\n", first]
                parts += [" " + word for word in rest]
            return parts[1:]
        first, *rest = text.split(" ")
        parts = [first]
        for word in rest:
            if parts[-1] and not parts[-1][-1].isspace():
                parts.append(" " + word)
            else:
                parts[-1] += " " + word
        return parts

    def _learn(self, words: list[str]) -> None:
        """Encode new words, many at a time with line feeds between them."""
        known, plain, ended = self.known, [], []
        for word in words:
            if not word or "\n" in word or word[-1].isspace() or word[:2].isspace():
                known[word] = self._ids(word).tobytes()
            elif word[-1] in ".,;:!?" and word[-2:-1].isalpha() and word[-2] < "\u0250":
                # A mark after a letter is a token of its own.
                ended.append(word)
                if word[:-1] not in known:
                    plain.append(word[:-1])
            else:
                plain.append(word)
        plain = list(dict.fromkeys(plain))
        for at in range(0, len(plain), 1000):
            part = plain[at : at + 1000]
            ids = self._ids("\n".join(part))
            ends = np.append(np.flatnonzero(ids == self.line_feed[0]), len(ids)) * 4
            data, start = ids.tobytes(), 0
            for word, end in zip(part, ends.tolist()):
                known[word] = data[start:end]
                start = end + 4
        marks = {mark: self._ids(mark).tobytes() for mark in ".,;:!?"}
        for word in ended:
            known[word] = known[word[:-1]] + marks[word[-1]]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian 32-bit ids of each text."""
        cut = [[] if any(s in t for s in self.special) else self._cut(t) for t in texts]
        if len(self.known) > self.remember:
            self.known = {}
        known = self.known
        self._learn(list({word for words in cut for word in words if word not in known}))
        return [b"".join([known[word] for word in words]) if words else self._ids(text).tobytes() for words, text in zip(cut, texts)]


@lru_cache(maxsize=1)
def word_encoder(tokenizer_file: str) -> WordEncoder:
    """This process's encoder; a worker's next task finds the words of the last one."""
    return WordEncoder(tokenizer_file)


def _fill(pieces: list[tuple], room: int) -> list[tuple]:
    """Take ``room`` tokens off the end of ``pieces``, cutting the last piece taken if need be."""
    window = []
    while room:
        doc, start, ids, total = pieces.pop()
        window.append((doc, start, ids[: 4 * room], total))
        if len(ids) > 4 * room:
            pieces.append((doc, start + room, ids[4 * room :], total))
        room -= min(room, len(ids) // 4)
    return window


def _power_cuts(pieces: list[tuple], fill: int) -> Iterator[list[tuple]]:
    """The pieces of one window, cut into windows whose sizes are powers of two."""
    pieces = pieces[::-1]
    while fill:
        room = 1 << (fill.bit_length() - 1)
        fill -= room
        yield _fill(pieces, room)


class Packer:
    """Packs a stream of documents block by block."""

    def __init__(self, window: int, block_tokens: int, least_fill: float = 0.99) -> None:
        self.window, self.block_tokens, self.least_fill = window, block_tokens, least_fill
        self.waiting: list[tuple] = []
        self.tokens = 0

    def add(self, doc: int | None, ids: bytes) -> Iterator[list[tuple]]:
        total, step = len(ids) // 4, 4 * self.window
        whole = len(ids) - len(ids) % step
        for at in range(0, whole, step):
            yield [(doc, at // 4, ids[at : at + step], total)]
        if whole < len(ids):
            self.waiting.append((doc, whole // 4, ids[whole:], total))
            self.tokens += total - whole // 4
            if self.tokens >= self.block_tokens:
                yield from self.pack(last=False)

    def pack(self, last: bool) -> Iterator[list[tuple]]:
        pieces, self.waiting = self.waiting, []
        for indexes in best_fit_decreasing([len(p[2]) // 4 for p in pieces], self.window):
            window = [pieces[i] for i in indexes]
            fill = sum(len(p[2]) for p in window) // 4
            if fill >= self.least_fill * self.window:
                yield window
            elif last:
                yield from _power_cuts(window, fill)
            else:
                self.waiting += window
        self.tokens = sum(len(p[2]) for p in self.waiting) // 4
        if self.tokens > self.block_tokens // 2:  # pieces that hardly fit together: cut them to fit
            pieces = self.waiting[::-1]
            for _ in range(self.tokens // self.window):
                yield _fill(pieces, self.window)
            self.waiting, self.tokens = pieces[::-1], self.tokens % self.window


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = 2048,
    end_id: int = 1,
    block_tokens: int = 4_000_000,
    with_ids: bool = False,
) -> DataFrame:
    """One row per piece of a document: where it starts, and which sequence holds it at which offset.

    ``length`` counts ids and ``ids_crc32`` is the checksum of them as unsigned little-endian
    32-bit numbers. ``with_ids`` adds the ids themselves, in that form, as ``ids``.
    ``tokenizer_file`` must be readable on every executor.
    """
    end = np.array([end_id], dtype="<u4").tobytes()
    names = [part.split()[0] for part in PIECES.split(", ")] + ["ids"] * with_ids

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, packer = word_encoder(tokenizer_file), Packer(window, block_tokens)
        sequence = TaskContext.get().partitionId() << 33
        rows: list[tuple] = []

        def place(windows: Iterator[list[tuple]]) -> None:
            nonlocal sequence
            for pieces in windows:
                offset = 0
                for doc, start, ids, total in pieces:
                    length = len(ids) // 4
                    rows.append((doc, start, length, zlib.crc32(ids), total, sequence, offset) + ((ids,) if with_ids else ()))
                    offset += length
                sequence += 1

        def flush() -> pd.DataFrame:
            out = pd.DataFrame(rows, columns=names)
            out["doc_id"] = out["doc_id"].astype("Int64")
            rows.clear()
            return out

        for batch in batches:
            ids_of, texts = [None if pd.isna(i) else int(i) for i in batch["id"]], batch["text"].tolist()
            for at in range(0, len(texts), 500):
                for doc, ids in zip(ids_of[at : at + 500], encoder.encode(texts[at : at + 500])):
                    place(packer.add(doc, ids + end))
                if len(rows) > 20_000:
                    yield flush()
        place(packer.pack(last=True))
        yield flush()

    chosen = docs.select(F.col(f"`{id_col}`").alias("id"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"))
    return chosen.mapInPandas(pack, PIECES + ", ids binary" * with_ids)
