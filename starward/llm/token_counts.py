"""Token counts of texts by byte-pair merging, without making the tokens.

A word starts as one symbol a byte. A heap holds its adjacent pairs by merge rank and a linked list
its symbols; the pair of the lowest rank is merged over and over. The count is the number of bytes
minus the number of merges. The time grows with the length of a word times its logarithm, so a text
that is a single very long word is no danger. Words repeat a lot, so counts of short ones are kept.

The vocabulary file says how texts are cleaned and split into words. Special strings inside a text
count as one token each, which is how the tokenizer treats them. Null and empty texts have no
tokens. Every row is counted, repeated rows too, and all other columns pass through untouched.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

#: What the vocabulary file must do to a text, in this order.
NORMALIZERS = ["NFC", "Replace", "Lowercase"]

#: Characters outside common, long settled blocks. Versions of Unicode disagree on some of them.
UNSETTLED = r"[^\u0000-\u04FF\u2000-\u206F\u3000-\u30FF\u4E00-\u9FA5\uAC00-\uD7A3\uFF00-\uFFEF]"


class PairMerger:
    """Counts the tokens of single words, given as UTF-8 bytes."""

    def __init__(self, vocabulary: dict[str, int], merges: list[list[str]], word_end: str, alphabet: dict[int, str]) -> None:
        self.inner = [vocabulary[alphabet[b]] for b in range(256)]
        self.last = [vocabulary[alphabet[b] + word_end] for b in range(256)]
        self.size = len(vocabulary)
        self.rank = {vocabulary[a] * self.size + vocabulary[b]: rank for rank, (a, b) in enumerate(merges)}
        self.merged = [vocabulary[a + b] for a, b in merges]

    def count(self, word: bytes) -> int:
        """Tokens of one word of at least one byte."""
        size, rank = self.size, self.rank
        symbols = [self.inner[b] for b in word]
        symbols[-1] = self.last[word[-1]]
        end = len(symbols)
        after = list(range(1, end + 1))
        before = list(range(-1, end - 1))
        pairs = [(rank[key], at) for at in range(end - 1) if (key := symbols[at] * size + symbols[at + 1]) in rank]
        heapq.heapify(pairs)
        left = end
        while pairs:
            order, at = heapq.heappop(pairs)
            right = after[at]
            # An entry is out of date if either symbol has been merged since.
            if symbols[at] < 0 or right == end or rank.get(symbols[at] * size + symbols[right]) != order:
                continue
            symbols[at], symbols[right] = self.merged[order], -1
            after[at] = right = after[right]
            left -= 1
            if right < end:
                before[right] = at
                if (key := symbols[at] * size + symbols[right]) in rank:
                    heapq.heappush(pairs, (rank[key], at))
            if (first := before[at]) >= 0 and (key := symbols[first] * size + symbols[at]) in rank:
                heapq.heappush(pairs, (rank[key], first))
        return left


class WordCounts(dict):
    """Token counts by word, worked out when first asked for. Long words are not kept."""

    def __init__(self, merger: PairMerger, longest: int = 40) -> None:
        super().__init__()
        self.merger, self.longest = merger, longest

    def __missing__(self, word: str) -> int:
        count = self.merger.count(word.encode("utf-8"))
        if len(word) <= self.longest:
            self[word] = count
        return count


class TokenCounter:
    """Counts the tokens of whole texts by the vocabulary in ``tokenizer_file``."""

    def __init__(self, tokenizer_file: str, remember: int = 500_000, piece: int = 1_000_000) -> None:
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        with open(tokenizer_file, encoding="utf-8") as f:
            file = json.load(f)
        steps = [n["type"] for n in file["normalizer"]["normalizers"]]
        if file["model"]["type"] != "BPE" or steps != NORMALIZERS:
            raise ValueError(f"{tokenizer_file} does not hold lower-case words merged pair by pair")
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.split = regex.compile(file["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.special = regex.compile("|".join(regex.escape(t["content"]) for t in file["added_tokens"]) or r"(?!)")
        self.unsettled = regex.compile(UNSETTLED)
        self.gap = regex.compile(r"\s")
        # Bytes stand for themselves where they print, and for characters above 255 elsewhere.
        shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
        hidden = [b for b in range(256) if b not in shown]
        alphabet = {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}
        assert set(alphabet.values()) == set(ByteLevel.alphabet())
        model = file["model"]
        merger = PairMerger(model["vocab"], model["merges"], model["end_of_word_suffix"], alphabet)
        self.words, self.remember, self.piece = WordCounts(merger), remember, piece

    def _pieces(self, text: str) -> Iterator[str]:
        """The text in parts of bounded length, cut at white space, where no word can be cut."""
        start = 0
        while len(text) - start > self.piece:
            gap = self.gap.search(text, start + self.piece)
            if gap is None:
                break
            yield text[start : gap.start()]
            start = gap.start()
        yield text[start:]

    def _words(self, text: str) -> list[str]:
        if text.isascii():
            return self.split.findall(text.lower())
        text = self.tokenizer.normalizer.normalize_str(text)
        if self.unsettled.search(text):  # the tokenizer splits these by its own tables
            return [text[a:b] for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]
        return self.split.findall(text)

    def count(self, text: str) -> int:
        """Tokens of ``text``, special strings inside it included."""
        parts = self.special.split(text) if "<|" in text else [text]
        total = len(parts) - 1
        for part in parts:
            for piece in self._pieces(part):
                if len(self.words) > self.remember:
                    self.words.clear()
                total += sum(map(self.words.__getitem__, self._words(piece)))
        return total


@lru_cache(maxsize=2)
def counter(tokenizer_file: str) -> TokenCounter:
    """The counter of a vocabulary file, loaded once a worker."""
    return TokenCounter(tokenizer_file)


def token_count(text: Column, tokenizer_file: str) -> Column:
    """The number of tokens of a text column, as a long; null texts have none."""

    @F.pandas_udf("long")
    def counts(texts: pd.Series) -> pd.Series:
        count = counter(tokenizer_file).count
        return pd.Series([count(t) for t in texts], dtype="int64")

    return counts(F.coalesce(text, F.lit("")))
