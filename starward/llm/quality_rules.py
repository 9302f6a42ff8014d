"""Quality filtering by weak supervision.

Each hand-written rule looks at one trait of a document and votes good or bad on it, or abstains
where the trait is borderline or the text too short to show it. No rule decides alone: how often each
one votes good on good and on bad documents is estimated from the votes of all documents by
expectation-maximisation, and a document is kept when its posterior probability of being good reaches
a threshold. So good votes can outweigh a fault that good documents often have.

The model only needs how often each combination of votes occurs. There are at most ``3 ** 9``
combinations, however many documents there are, so that table is what reaches the driver. Texts are
read once: their measures are stored with the rows.

Null and empty texts have no words: every measure is zero, every rule abstains, and the document
fails the minimum length. Repeated rows are judged separately and alike; further columns pass
through untouched, whatever their names.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starward.llm.common import WHITE_SPACE, free_name, stored, text_bytes

MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, "
    "n_repeat_words long, n_upper_words long, n_distinct_words long, n_closed_lines long, n_marked_words long, n_ended_words long"
)
SYMBOLS = b"#*$%&|<>"
SENTENCE_ENDS = tuple(mark.encode() for mark in (".", "!", "?", "\u3002", "\u0964", "\u061f"))

#: How often a rule votes good on a good and on a bad document, as assumed before any vote is seen.
ASSUMED = (0.95, 0.6)


def _repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur more than once in the text."""
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    covered, end = 0, 0  # end: first word not counted yet
    for i, window in enumerate(windows):
        if counts[window] > 1:
            covered += i + 3 - max(i, end)
            end = i + 3
    return covered


def measure_text(text: bytes) -> tuple[int, ...]:
    """The measures of one UTF-8 text, in the order of ``MEASURES``."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    solid = text.translate(None, WHITE_SPACE)
    symbols = len(text) - len(text.translate(None, SYMBOLS))
    return (
        len(words),
        len(solid.decode("utf-8", "replace")),
        symbols,
        len(lines),
        len(lines) - len(set(lines)),
        _repeated_words(words),
        sum(len(w) > 1 and w.isupper() for w in words),
        len(set(words)),
        sum(line.rstrip()[-1:] in (b".", b"!", b"?", b'"') for line in lines),
        sum(len(w) > len(w.translate(None, SYMBOLS)) for w in words) if symbols else 0,
        sum(w.endswith(SENTENCE_ENDS) for w in words),
    )


def _measures(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    names = [part.split()[0] for part in MEASURES.split(", ")]
    for batch in texts:
        yield pd.DataFrame([measure_text(t) for t in batch], columns=names, dtype="int64")


def votes(m: Column) -> list[Column]:
    """One column per rule: 1 for good, -1 for bad, 0 to abstain. ``m`` holds the measures."""
    n, lines = m["n_words"], m["n_lines"]
    some, enough = n > 0, n >= 20
    mean_length = m["word_chars"] / F.greatest(n, F.lit(1))
    span = F.least(n, F.lit(400))  # longer texts repeat their words by nature
    rules = [  # (when it has a say, bad, good)
        (some, m["n_symbols"] * 100 > 10 * n, m["n_symbols"] * 100 <= n),
        (some, m["n_marked_words"] * 100 > 8 * n, m["n_marked_words"] * 100 <= n),
        (some, m["n_upper_words"] * 100 > 40 * n, m["n_upper_words"] * 100 <= 5 * n),
        (some, ~mean_length.between(2, 14), mean_length.between(3, 10)),
        (some, m["n_closed_lines"] * 100 < 30 * lines, m["n_closed_lines"] * 100 >= 60 * lines),
        (lines >= 3, m["n_dup_lines"] * 100 > 20 * lines, m["n_dup_lines"] == 0),
        (enough, m["n_repeat_words"] * 100 > 30 * n, m["n_repeat_words"] * 100 <= 10 * n),
        (enough, m["n_distinct_words"] * 100 < 25 * span, m["n_distinct_words"] * 100 >= 50 * span),
        (enough, m["n_ended_words"] * 100 < 3 * n, (m["n_ended_words"] * 100).between(4 * n, 25 * n)),
    ]
    return [F.when(has_say & bad, -1).when(has_say & good, 1).otherwise(0) for has_say, bad, good in rules]


def fit_votes(patterns: np.ndarray, counts: np.ndarray, rounds: int = 500, assumed_share: float = 0.1) -> tuple[float, np.ndarray, np.ndarray]:
    """Fit the vote model by expectation-maximisation.

    ``patterns`` holds one vote combination a row and ``counts`` its documents. Returns the log
    odds of good before any vote, and what a good and what a bad vote of each rule adds to them.
    The rates in ``ASSUMED`` weigh as much as ``assumed_share`` of the documents, at any size. They
    fix which class is the good one, and keep the bad class from shrinking to a single kind of fault.
    No vote ever counts for the opposite of what it says.
    """
    good, bad = (patterns == 1).astype(float), (patterns == -1).astype(float)
    assumed = assumed_share * max(float(counts.sum()), 1.0)
    prior, on_good, on_bad = 0.5, np.full(patterns.shape[1], ASSUMED[0]), np.full(patterns.shape[1], ASSUMED[1])
    for _ in range(rounds):
        odds = np.log(prior / (1 - prior)) + good @ np.log(on_good / on_bad) + bad @ np.log((1 - on_good) / (1 - on_bad))
        is_good = counts / (1 + np.exp(-odds))
        is_bad = counts - is_good
        before = on_good
        on_good = (is_good @ good + assumed * ASSUMED[0]) / (is_good @ (good + bad) + assumed)
        on_bad = np.minimum((is_bad @ good + assumed * ASSUMED[1]) / (is_bad @ (good + bad) + assumed), on_good)
        prior = float(np.clip((is_good.sum() + 1) / (counts.sum() + 2), 0.05, 0.95))
        if np.abs(on_good - before).max() < 1e-7:
            break
    return float(np.log(prior / (1 - prior))), np.log(on_good / on_bad), np.log((1 - on_good) / (1 - on_bad))


def judge_quality(
    docs: DataFrame,
    text_col: str = "text",
    min_words: int = 50,
    max_repeat_percent: int = 50,
    threshold: float = 0.5,
    keep: list[str] | None = None,
) -> DataFrame:
    """Judge every row: its columns ``keep`` (default all) plus one struct column ``quality``.

    The struct has the measures, ``base_failed`` (fewer than ``min_words`` words, or more than
    ``max_repeat_percent`` percent of them in repeated windows), ``probability`` (posterior of
    being good) and ``kept`` (false if ``base_failed``, else ``probability >= threshold``). If the
    input has a column ``quality``, the new one is ``quality_``. An empty table gives an empty result.
    """
    keep = docs.columns if keep is None else keep
    out = free_name(docs.select(*[F.col(f"`{c}`") for c in keep]), "quality")
    measured = stored(docs.select(*[F.col(f"`{c}`") for c in keep], F.pandas_udf(_measures, MEASURES)(text_bytes(text_col)).alias(out)), "quality-measures")
    m = F.col(f"`{out}`")
    cast = votes(m)
    table = measured.select(F.array(*cast).alias("votes")).groupBy("votes").count().collect()
    patterns = np.array([r["votes"] for r in table], dtype=np.int8).reshape(-1, len(cast))
    start, for_good, for_bad = fit_votes(patterns, np.array([r["count"] for r in table], dtype=float))
    odds = F.lit(start)
    for vote, up, down in zip(cast, for_good.tolist(), for_bad.tolist()):
        odds = odds + F.when(vote == 1, up).when(vote == -1, down).otherwise(0.0)
    probability = 1 / (1 + F.exp(-odds))
    failed = (m["n_words"] < min_words) | (100 * m["n_repeat_words"] > max_repeat_percent * m["n_words"])
    return measured.withColumn(
        out,
        F.struct(f"`{out}`.*", failed.alias("base_failed"), probability.alias("probability"), (~failed & (probability >= threshold)).alias("kept")),
    )


def filter_quality(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows judged good, with the columns they came with."""
    judged = judge_quality(docs, text_col)
    return judged.filter(F.col(f"`{judged.columns[-1]}`")["kept"]).select(*[F.col(f"`{c}`") for c in docs.columns])
