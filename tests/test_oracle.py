"""Each query with reference SQL returns the same multiset of rows as DuckDB running that SQL."""

from __future__ import annotations

import os

import pytest

from starward import queries
from tests.conftest import data_root
from tests.oracle import SQL_DIR, compare, reference_sql

NAMES = sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, name, dataset):
    root = os.path.join(data_root(), dataset)
    if not os.path.isdir(root):
        pytest.skip(f"{root} missing")
    got, want = compare(getattr(queries, name)(spark, root), reference_sql(name), root)
    assert len(got) == len(want), f"{name}: {len(got)} rows vs {len(want)} expected"
    diff = [(g, w) for g, w in zip(got, want) if g != w][:5]
    assert not diff, f"{name}: first differences {diff}"
