"""Hard negatives and whitening against plain loops and NumPy, on small rows made up here, odd ones included."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starward.llm.common import stored
from starward.llm.hard_negatives import BLOCK, ColumnBlock, _search, mine_hard_negatives
from starward.llm.whitening import spectral_components, whiten

ROWS = "vec_id long, embedding array<double>, label int, rank string, anchor int"
NAN = float("nan")


def made_up(count: int, dims: int = 6) -> list[tuple]:
    """Vectors in a few directions, so that scores repeat, with unusable rows between them."""
    rng = np.random.default_rng(5)
    rows = [(i, (rng.integers(-3, 4, dims) / 4).tolist(), 0 if i % 3 == 0 else int(rng.integers(4)), "x", 1) for i in range(count)]
    rows[7] = (7, rows[6][1], 0, None, None)
    odd = [(None, rows[0][1], 1), (1000, None, 1), (1001, [], 1), (1002, [0.5, None, 0.0, 0.0, 0.0, 0.0], 1), (1003, [NAN] * dims, 1), (1004, [1.0], 2), (1005, rows[1][1], None), (10, rows[2][1], 1)]
    return rows + [(*o, None, None) for o in odd]


def best(score: dict[int, int], ids: list[int], k: int) -> list[int]:
    return sorted(score, key=lambda i: (-score[i], ids[i]))[:k]


def mined_by_loops(rows: list[tuple]) -> list[tuple]:
    usable = [r for r in rows if r[0] is not None and r[2] is not None and r[1] and len(r[1]) == 6 and all(c is not None and c == c for c in r[1])]
    ids, labels = [r[0] for r in usable], [r[2] for r in usable]
    v = np.floor(256 * np.array([r[1] for r in usable])).astype(int)
    out = []
    for a in range(len(usable)):
        if ids[a] % 10:
            continue
        scores = {i: int(v[a] @ v[i]) for i in range(len(usable)) if ids[i] != ids[a]}
        for p in best({i: s for i, s in scores.items() if labels[i] == labels[a]}, ids, 5):
            near = {i: s for i, s in scores.items() if labels[i] != labels[a] and 50 * scores[p] <= 100 * s <= 95 * scores[p]}
            out += [(ids[a], ids[p], n, ids[i], scores[p], near[i]) for n, i in enumerate(best(near, ids, 3), 1)]
    return sorted(out)


def test_anchors_are_shuffled_to_the_blocks(spark, capsys):
    """Each group of blocks gets a copy of all anchors; together they may be far too large to broadcast."""
    blocks = stored(spark.createDataFrame([(0, [1], [0], 2, b"\0\0")], BLOCK), "blocks")
    anchors = stored(spark.createDataFrame([(0, [1])], "anchor long, v array<long>"), "anchors")
    _search(blocks, anchors, groups=4, anchor_rows=10, look=None).explain()
    assert "SortMergeJoin" in (plan := capsys.readouterr().out) and "Broadcast" not in plan


@pytest.mark.parametrize("block_rows", [7, 8192])
def test_hard_negatives_equal_a_plain_search(spark, block_rows):
    rows = made_up(150)
    found = mine_hard_negatives(spark.createDataFrame(rows, ROWS), "vec_id % 10 = 0", block_rows=block_rows, anchor_rows=4)
    assert sorted(map(tuple, found.collect())) == mined_by_loops(rows) != []


def test_hard_negatives_of_nothing(spark):
    assert mine_hard_negatives(spark.createDataFrame([], ROWS), "vec_id = 0").isEmpty()
    assert mine_hard_negatives(spark.createDataFrame(made_up(20), ROWS), "vec_id = 999").isEmpty()


@settings(max_examples=60, deadline=None)
@given(seed=st.integers(0, 10**6), k=st.integers(1, 6), step=st.integers(1, 5))
def test_no_candidate_is_pruned_too_early(seed, k, step):
    rng = np.random.default_rng(seed)
    columns, anchor = rng.integers(-9, 10, (5, 40)).astype(float), rng.integers(-9, 10, 5).astype(float)
    block, scores = ColumnBlock(np.arange(40), np.zeros(40, int), columns), anchor @ columns
    live, found = block.scan(anchor, np.arange(40), lambda low, high: high >= np.sort(low)[-min(k, len(low))], step)
    assert set(np.flatnonzero(scores >= np.sort(scores)[-k])) <= set(live)
    assert (found == scores[live]).all()


@pytest.mark.parametrize("values", [[3.0, 2.0, 1.0], [5.0, 5.0, 1.0, 0.0], [0.0, 0.0], [7.0], [1e9, 1.0, 1e-6]])
def test_components_of_known_spectra(values):
    turn, _ = np.linalg.qr(np.random.default_rng(2).standard_normal((len(values), len(values))))
    matrix = turn * values @ turn.T
    found, vectors = spectral_components(matrix)
    scale = max(values) or 1
    assert np.allclose(found, sorted(values, reverse=True), atol=1e-13 * scale, rtol=0)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-13)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-13 * scale)


def test_whitening_equals_numpy_and_skips_unusable_rows(spark):
    rows = made_up(200)
    done = whiten(spark.createDataFrame(rows, ROWS), components=3).toPandas()
    used = [r for r in rows if r[1] and len(r[1]) == 6 and None not in r[1] and r[1][0] == r[1][0]]
    assert len(done) == len(used) and done["vec_id"].isna().sum() == 1  # a row without id has a vector all the same
    x = np.floor(1024 * np.array([r[1] for r in used])).astype(int) + 100_000
    exact = {r[0]: sum(int(v) ** 2 for v in row) for r, row in zip(used, len(x) * x - x.sum(axis=0)) if r[0] not in (None, 10)}
    assert {i: d for i, d in zip(done["vec_id"], done["deviation"]) if i in exact} == exact
    values = np.linalg.eigvalsh(np.cov(x.T, bias=True))[::-1]
    assert np.allclose(done["explained"][0], values[:3] / values.sum(), rtol=1e-12)
    w = np.stack(done["whitened"])
    assert np.allclose(np.cov(w.T, bias=True), np.eye(3), atol=1e-10) and done["identity_error"].max() < 1e-10


def test_whitening_without_spread_or_rows(spark):
    same = whiten(spark.createDataFrame([(1, [0.5, 0.25], 0, "x", 1)] * 3, ROWS)).toPandas()
    assert len(same) == 3 and same["deviation"].tolist() == [0] * 3 and not np.stack(same["whitened"]).any()
    assert whiten(spark.createDataFrame([], ROWS)).isEmpty()
