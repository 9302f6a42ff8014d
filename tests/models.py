"""Plain-Python models of the dimension merges, for checking the Spark plans row by row."""

from __future__ import annotations

import datetime as dt

from tests.oracle import duckdb_rows, reference_sql

LOADS = [dt.date(2024, 1, 1), dt.date(2024, 3, 1), dt.date(2024, 5, 1), dt.date(2024, 7, 1)]


def _py(v):
    if v is None:
        return None
    try:
        import pandas as pd

        if v is pd.NA or v is pd.NaT or (isinstance(v, float) and v != v):
            return None
    except Exception:
        pass
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime) and v.time() == dt.time():
        return v.date()
    if hasattr(v, "item"):
        return v.item()
    return v


def extract(root: str, name: str, id_col: str, cols: list[str]) -> dict:
    """{snapshot date: {id: values}} from the extract's reference SQL."""
    df = duckdb_rows(reference_sql(name), root)
    out: dict = {}
    for rec in df.to_dict("records"):
        d = _py(rec.get("snapshot_date")) if "snapshot_date" in rec else None
        out.setdefault(d, {})[int(rec[id_col])] = tuple(_py(rec[c]) for c in cols)
    return out


def used_ids(root: str, columns: list[tuple[str, str]]) -> dict:
    """{load date: set of ids} named by the as-of tables (name of the as-of SQL, id column)."""
    out: dict = {d: set() for d in LOADS}
    for sql_name, col in columns:
        df = duckdb_rows(reference_sql(sql_name), root)
        for rec in df[["load_date", col]].to_dict("records"):
            if _py(rec[col]) is not None:
                out[_py(rec["load_date"])].add(int(rec[col]))
    return out


def scd1(sources: dict, used: dict, dated: bool = True) -> list[tuple]:
    """(load, id, action, values...) over the loads, starting empty."""
    dim: dict = {}
    rows = []
    for d in LOADS:
        src = sources[d] if dated else sources[None]
        for i, vals in src.items():
            if i not in dim:
                rows.append((d, i, "insert", *vals))
            elif dim[i] != vals:
                rows.append((d, i, "update", *vals))
            else:
                rows.append((d, i, "unchanged", *vals))
        for i in list(dim):
            if i in src:
                continue
            if i in used[d]:
                rows.append((d, i, "kept", *dim[i]))
            else:
                rows.append((d, i, "delete", *([None] * len(dim[i]))))
                del dim[i]
        for i, vals in src.items():
            dim[i] = vals
    return rows


def scd2_current(sources: dict) -> list[tuple]:
    """(id, start, end, is_current, values...) after the loads, matching current versions only."""
    versions: list[list] = []
    for d in LOADS:
        src = sources[d]
        current = {v[0]: v for v in versions if v[3] == 1}
        for i, vals in src.items():
            cur = current.get(i)
            if cur is None or tuple(cur[4:]) != vals:
                if cur is not None:
                    cur[2], cur[3] = d, 0
                versions.append([i, d, None, 1, *vals])
        for i, cur in current.items():
            if i not in src:
                cur[2], cur[3] = d, 0
    return [tuple(v) for v in versions]


def scd2_reference(sources: dict) -> list[tuple]:
    """(id, start, end, is_current, values...) after the loads under the legacy rule (closed versions match too)."""

    def equal(a, b):
        return all(x is not None and y is not None and x == y for x, y in zip(a, b))

    versions: list[list] = []
    for d in LOADS:
        src = sources[d]
        before = list(versions)
        for v in before:
            vals = src.get(v[0])
            if vals is None or not equal(tuple(v[4:]), vals):
                v[2], v[3] = d, 0
        for i, vals in src.items():
            if not any(v[0] == i and equal(tuple(v[4:]), vals) for v in before):
                versions.append([i, d, None, 1, *vals])
    return [tuple(v) for v in versions]
