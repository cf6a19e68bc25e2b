"""Shared test helpers: reading landed tables with pyarrow and comparing rows."""

from __future__ import annotations

import math

import pyarrow.parquet as pq


def landed_rows(root: str, name: str) -> list[dict]:
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def day_file_pairs(root: str) -> list[tuple[str, bytes]]:
    return [(r["path"], r["content"]) for r in landed_rows(root, "day_files")]


def close(a, b, rel=1e-12, abs_tol=1e-12) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_rows_match(actual: list[dict], expected: list[dict], key: tuple[str, ...], cols, rel=1e-12):
    amap = {tuple(r[k] for k in key): r for r in actual}
    emap = {tuple(r[k] for k in key): r for r in expected}
    assert len(amap) == len(actual), "duplicate keys in actual"
    assert set(amap) == set(emap), (sorted(set(amap) - set(emap))[:5], sorted(set(emap) - set(amap))[:5])
    bad = []
    for k, e in emap.items():
        a = amap[k]
        for c in cols:
            if not close(a[c], e[c], rel=rel):
                bad.append((k, c, a[c], e[c]))
    assert not bad, bad[:10]


def assert_multiset_match(actual: list[dict], expected: list[dict], cols, rel=1e-12):
    def norm(r):
        return tuple(r[c] for c in cols)

    a = sorted(actual, key=lambda r: repr(norm(r)))
    e = sorted(expected, key=lambda r: repr(norm(r)))
    assert len(a) == len(e), (len(a), len(e))
    bad = [(x, y) for x, y in zip(a, e) if not all(close(x[c], y[c], rel=rel) for c in cols)]
    assert not bad, bad[:5]
