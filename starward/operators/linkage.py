"""Probabilistic record linkage: which known record, if any, does a new record belong to?

Records meet where they agree on a blocking key, so no all-pairs comparison is made. Each pair is
compared field by field: equal, close (a typing error apart), different or missing. How much each
outcome says is estimated, not set: its frequency among pairs put together at random gives the
chance of coincidence, and expectation-maximisation over the candidate pairs gives its frequency
among true matches. Only counts of comparison patterns reach the driver, at most ``4 ** fields``.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LEVELS = ("different", "close", "equal")


def _texts(df: DataFrame, id_col: str, fields: Sequence[str]) -> DataFrame:
    """``id`` and ``r``, the fields as lower-case text; empty ones are null."""
    cleaned = [F.nullif(F.lower(F.trim(F.col(f).cast("string"))), F.lit("")).alias(f) for f in fields]
    return df.select(F.col(id_col).alias("id"), F.struct(*cleaned).alias("r"))


def _keyed(df: DataFrame, blocks: Sequence[Sequence[str]]) -> DataFrame:
    """Add ``keys``: one text per block, null where a field is missing. Letters are sorted, so swapped ones don't matter."""
    letters = {f: F.array_join(F.array_sort(F.split(F.col("r")[f], "")), "") for block in blocks for f in block}
    return df.withColumn("keys", F.array(*[F.concat(F.lit(f"{n}:"), *[F.concat(letters[f], F.lit("|")) for f in block]) for n, block in enumerate(blocks)]))


def _pattern(a: Column, b: Column, fields: Sequence[str], typos: int) -> Column:
    """An array with the comparison of each field: 2 equal, 1 close, 0 different, null missing."""
    levels = [F.when(a[f] == b[f], 2).when(F.levenshtein(a[f], b[f], typos) >= 0, 1).when(a[f] != b[f], 0) for f in fields]
    return F.array(*levels)


def _candidates(known: DataFrame, new: DataFrame, blocks: Sequence[Sequence[str]], crowd: int) -> DataFrame:
    """Pairs that share a blocking key, each once.

    A key that more than ``crowd`` known records share says little by itself, a placeholder address
    for instance. Under it only records with the same full content of another key meet.
    """
    sides = [df.select("id", "r", "keys", F.posexplode("keys").alias("block", "key")).filter("key IS NOT NULL") for df in (known, new)]
    crowded = sides[0].groupBy("key").count().filter(F.col("count") > crowd).select("key", F.lit(True).alias("crowded"))
    finer = F.explode(F.when(F.col("crowded"), F.array_compact(F.transform("keys", lambda k: F.when(k != F.col("key"), F.concat("key", k))))).otherwise(F.array("key")))
    a, b = (side.join(crowded, "key", "left").withColumn("key", finer) for side in sides)
    a = a.select(F.col("id").alias("known_id"), F.col("r").alias("a"), F.col("keys").alias("a_keys"), "block", "key")
    b = b.select(F.col("id").alias("new_id"), F.col("r").alias("b"), F.col("keys").alias("b_keys"), "key")
    # A pair that shares several keys comes from the first of them alone.
    earlier = F.arrays_overlap(F.array_compact(F.slice("a_keys", F.lit(1), F.col("block"))), F.array_compact(F.col("b_keys")))
    return a.join(b, "key").filter(~earlier).select("new_id", "known_id", "a", "b")


def _frequencies(patterns: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Share of each level per field among weighted patterns, slightly smoothed; missing values don't count."""
    counts = np.array([[weights[patterns[:, f] == level].sum() for level in range(len(LEVELS))] for f in range(patterns.shape[1])])
    return (counts + 0.5) / (counts.sum(axis=1, keepdims=True) + 0.5 * len(LEVELS))


def _likelihood(patterns: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """Log-probability of each pattern, fields taken as independent."""
    seen = patterns >= 0
    return np.where(seen, np.log(shares[np.arange(patterns.shape[1]), np.maximum(patterns, 0)]), 0).sum(axis=1)


def fit_weights(matched: dict[tuple, int], by_chance: dict[tuple, int], rounds: int = 200) -> tuple[np.ndarray, float]:
    """Log-weight of each field and level for a match, and the log-odds of a match among candidates.

    Both arguments count comparison patterns, -1 for missing: of candidate pairs and of random pairs.
    """
    patterns, counts = np.array(list(matched)), np.array(list(matched.values()), dtype=float)
    chance = _frequencies(np.array(list(by_chance)), np.array(list(by_chance.values()), dtype=float))
    share, found = 0.5, np.tile([0.05, 0.15, 0.8], (patterns.shape[1], 1))
    for _ in range(rounds):
        odds = np.log(share / (1 - share)) + _likelihood(patterns, found) - _likelihood(patterns, chance)
        posterior = 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
        new_share = min(max(float(posterior @ counts / counts.sum()), 1e-6), 1 - 1e-6)
        found, change, share = _frequencies(patterns, posterior * counts), abs(new_share - share), new_share
        if change < 1e-9:
            break
    return np.log(found / chance), float(np.log(share / (1 - share)))


def _counts(patterns: DataFrame) -> dict[tuple, int]:
    rows = patterns.groupBy("pattern").count().collect()
    return {tuple(-1 if level is None else level for level in r["pattern"]): r["count"] for r in rows}


def link_records(
    known: DataFrame,
    new: DataFrame,
    id_col: str,
    fields: Sequence[str],
    blocks: Sequence[Sequence[str]],
    least: float = 0.5,
    typos: int = 2,
    crowd: int = 100,
) -> DataFrame:
    """Every new record with its most likely known record and the probability that this is right.

    Both frames hold ``id_col`` and ``fields``; ids aren't compared. Columns: ``id_col``,
    ``known_id`` and ``probability``, both null where no known record reaches ``least``. Equally
    likely ones go to the smallest id.
    """
    a, b = _keyed(_texts(known, id_col, fields), blocks), _keyed(_texts(new, id_col, fields), blocks)
    pairs = _candidates(a, b, blocks, crowd).select("new_id", "known_id", _pattern(F.col("a"), F.col("b"), fields, typos).alias("pattern"))
    pairs = pairs.checkpoint(eager=True)
    none = new.select(F.col(id_col), F.lit(None).cast(a.schema["id"].dataType).alias("known_id"), F.lit(None).cast("double").alias("probability"))
    matched = _counts(pairs)
    if not matched:
        return none
    # Random pairs: both sides fall into as many groups as there are known records, a few pairs each.
    groups = max(known.count() // 4, 1)
    drawn = [df.select("r", F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(groups)).alias("g")) for seed, df in enumerate((a, b))]
    chance = drawn[0].withColumnRenamed("r", "a").join(drawn[1].withColumnRenamed("r", "b"), "g")
    weights, prior = fit_weights(matched, _counts(chance.select(_pattern(F.col("a"), F.col("b"), fields, typos).alias("pattern"))))

    odds = F.lit(prior)
    for n, levels in enumerate(weights):
        odds += F.coalesce(F.element_at(F.array(*[F.lit(float(w)) for w in levels]), F.col("pattern")[n] + 1), F.lit(0.0))
    scored = pairs.withColumn("probability", 1 / (1 + F.exp(-odds))).filter(F.col("probability") >= least)
    best = Window.partitionBy("new_id").orderBy(F.desc("probability"), "known_id")
    top = scored.withColumn("n", F.row_number().over(best)).filter("n = 1").select(F.col("new_id").alias(id_col), "known_id", "probability")
    return new.select(id_col).join(top, id_col, "left")
