"""A factorisation machine that scores text quality.

Inputs are the hashed words of a text and its structure: how much of it is symbols, repeats,
capitals and so on, each as one of a few levels. Beside a weight of its own, every input has a
short vector, and the product of two vectors is the weight of that pair. All pairs are summed in
linear time: half the square of the summed vectors, less half the sum of their squares.

The model is fitted on at most ``sample_rows`` labelled texts, those whose id hashes lowest, so the
fit costs the same at any size. Scoring covers every text.

Null and empty texts have no words and are scored by their structure alone. An id with several
labels counts as good only if all of them say so; null labels are ignored. If all labels are equal
or none are left, every score is the share of good labels, or one half.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starward.llm.common import text_bytes
from starward.llm.quality_rules import measure_text

LEVELS = 12


@dataclass
class FactorisationMachine:
    """``bias`` plus, per input, a weight (column 0 of ``table``) and a vector (the others)."""

    bias: float
    table: np.ndarray
    word_slots: int

    def scores(self, inputs: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """The probability of good for each text's inputs (``slots``, ``values``)."""
        slots, values, ends = _joined(inputs)
        return _sigmoid(self.bias + _linear_and_pairs(self.table[slots] * values[:, None], ends)[0])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _joined(inputs: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    starts = np.cumsum([0] + [len(slots) for slots, _ in inputs[:-1]])
    return np.concatenate([s for s, _ in inputs]), np.concatenate([v for _, v in inputs]), starts


def _linear_and_pairs(rows: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's weighted sum plus its pair sum, and its summed vectors."""
    sums = np.add.reduceat(rows, starts, axis=0)
    squares = np.add.reduceat(rows[:, 1:] ** 2, starts, axis=0)
    return sums[:, 0] + 0.5 * (sums[:, 1:] ** 2 - squares).sum(axis=1), sums[:, 1:]


def text_inputs(text: bytes, word_slots: int) -> tuple[np.ndarray, np.ndarray]:
    """Slots and values of one UTF-8 text. Words share a total of one; each structure level is one."""
    n, chars, symbols, lines, dup_lines, repeats, upper, distinct, closed, marked, *_ = measure_text(text)
    words = set(text.lower().split())
    slots = np.fromiter(map(zlib.crc32, words), dtype=np.int64, count=len(words)) % word_slots
    per_word, per_line = max(n, 1), max(lines, 1)
    shares = (
        symbols / per_word, marked / per_word, repeats / per_word, upper / per_word, dup_lines / per_line,
        closed / per_line, distinct / max(min(n, 400), 1), chars / per_word / 20, np.log2(n + 1) / 20,
    )
    levels = [word_slots + i * LEVELS + min(LEVELS - 1, int(share * (LEVELS - 1) + 0.5)) for i, share in enumerate(shares)]
    return np.concatenate([slots, levels]), np.concatenate([np.full(len(slots), 1 / np.sqrt(max(len(slots), 1))), np.ones(len(levels))])


def fit(inputs: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, word_slots: int, rank: int = 8, epochs: int = 12, rate: float = 0.08, decay: float = 1e-4, seed: int = 1) -> FactorisationMachine:
    """Fit by stochastic gradient steps on the logistic loss, each weight with its own step size."""
    rng = np.random.default_rng(seed)
    table = np.zeros((word_slots + 9 * LEVELS, 1 + rank), dtype=np.float64)
    table[:, 1:] = rng.normal(0, 0.02, (len(table), rank))
    share = (labels.sum() + 1) / (len(labels) + 2) if len(labels) else 0.5
    bias, seen = float(np.log(share / (1 - share))), np.full(table.shape, 1e-3)
    if not len(labels) or labels.min() == labels.max():
        table[:] = 0
        return FactorisationMachine(bias, table, word_slots)
    for _ in range(epochs):
        for part in np.array_split(rng.permutation(len(labels)), max(1, len(labels) // 64)):
            slots, values, starts = _joined([inputs[i] for i in part])
            rows = table[slots] * values[:, None]
            total, vectors = _linear_and_pairs(rows, starts)
            error = _sigmoid(bias + total) - labels[part]
            sizes = np.diff(np.append(starts, len(slots)))
            step = np.empty_like(rows)
            step[:, 0] = values
            step[:, 1:] = values[:, None] * (np.repeat(vectors, sizes, axis=0) - rows[:, 1:])
            step *= np.repeat(error, sizes)[:, None] / len(part)
            used, at = np.unique(slots, return_inverse=True)
            gradient = np.stack([np.bincount(at, step[:, j], len(used)) for j in range(step.shape[1])], axis=1) + decay * table[used]
            seen[used] += gradient**2
            table[used] -= rate * gradient / np.sqrt(seen[used])
            bias -= rate * float(error.mean())
    return FactorisationMachine(bias, table.astype(np.float32), word_slots)


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", sample_rows: int = 6000, word_slots: int = 1 << 15) -> FactorisationMachine:
    """Fit on the ``sample_rows`` labelled rows whose ids hash lowest."""
    known = labels.filter(F.col(label_col).isNotNull()).groupBy(F.col(id_col).alias("labelled_id")).agg(F.min(label_col).alias("label"))
    sample = known.orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(sample_rows)

    def prepare(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            yield pd.DataFrame([text_inputs(t, word_slots) for t in batch], columns=["slots", "values"])

    chosen = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{text_col}`").alias("text")).join(F.broadcast(sample), F.col("doc_id") == F.col("labelled_id"))
    found = F.pandas_udf(prepare, "slots array<int>, values array<double>")(text_bytes("text"))
    # Bounded by sample_rows: a few thousand short arrays.
    rows = chosen.select("doc_id", "label", found.alias("x")).select("doc_id", "label", "x.*").toPandas().sort_values("doc_id", kind="stable")
    inputs = [(np.asarray(s, dtype=np.int64), np.asarray(v)) for s, v in zip(rows["slots"], rows["values"])]
    return fit(inputs, (rows["label"].to_numpy(dtype=float) > 0).astype(float), word_slots)


def quality_score(model: FactorisationMachine, text_col: str = "text") -> Column:
    """Probability that the text in ``text_col`` is good, as a column."""

    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            parts = [model.scores([text_inputs(t, model.word_slots) for t in batch[at : at + 256]]) for at in range(0, len(batch), 256)]
            yield pd.Series(np.concatenate(parts) if parts else [], dtype="float64")

    return F.pandas_udf(score, "double")(text_bytes(text_col))
