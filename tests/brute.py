"""Row-at-a-time reference implementations, read in file order, for small tables."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq


def rows(path: str, table: str) -> list[dict]:
    return pq.read_table(f"{path}/{table}.parquet").to_pylist()


def days(a: dt.date, b: dt.date) -> int:
    return (a - b).days


def too_young(birth, as_of, years) -> bool:
    return birth is not None and days(as_of, birth) * 4 < 1461 * years


def longer(v, n) -> bool:
    return v is not None and len(v) > n


def first_come(labelled: list[dict], keys: list[tuple]) -> list[dict]:
    """Mark rows without a reason 'duplicate' when an earlier accepted row shares a key."""
    seen = [set() for _ in keys]
    for r in labelled:
        if r["reason"] is not None:
            continue
        vals = [tuple(r[c] for c in k) for k in keys]
        if any(v in s for v, s in zip(vals, seen)):
            r["reason"] = "duplicate"
        else:
            for v, s in zip(vals, seen):
                s.add(v)
    return labelled
