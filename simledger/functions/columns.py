"""Column expressions shared by the jobs. All are built-in Spark expressions, so they
stay inside whole-stage code generation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from simledger.catalog import TABLES


def row_key(table: str, prefix: str | None = None) -> Column:
    """The table's key columns as text joined by '|': dates yyyy-MM-dd, integers in
    decimal, a null as the empty string."""
    cols = TABLES[table].key
    parts = [F.coalesce(F.col(f"{prefix}.{c}" if prefix else c).cast("string"), F.lit("")) for c in cols]
    return F.concat_ws("|", *parts)


def days_lived(birth: Column | str, as_of: dt.date) -> Column:
    return F.datediff(F.lit(as_of), F.col(birth) if isinstance(birth, str) else birth)


def younger_than(birth: Column | str, as_of: dt.date, years: int) -> Column:
    """True when the days from birth to ``as_of``, over 365.25, fall below ``years``.

    Written in integers: 4 * days < 1461 * years. Null when the birth date is null.
    """
    return days_lived(birth, as_of) * 4 < F.lit(1461 * years)


def to_cents(c: Column | str) -> Column:
    """A decimal(6,2) amount as a long number of cents."""
    col = F.col(c) if isinstance(c, str) else c
    return (col * 100).cast("long")


def from_cents(c: Column | str, precision: int = 6) -> Column:
    """Cents back to decimal(precision, 2)."""
    col = F.col(c) if isinstance(c, str) else c
    return (col.cast("decimal(20,0)") / F.lit(100)).cast(f"decimal({precision},2)")


def conflicts(n_start, n_end, o_start, o_end, strict: bool = False) -> Column:
    """Employment-overlap rule: does new contract n conflict with old contract o?

    Non-strict (the stored rule): both open; n open and o closed with o ending after
    n starts; n closed and o open with o starting before n; both closed and n's start
    or end strictly inside o, or n strictly containing o. Strict: the half-open
    intervals [start, end) overlap, a null end being unbounded.
    """
    ns, ne, os_, oe = (F.col(x) if isinstance(x, str) else x for x in (n_start, n_end, o_start, o_end))
    if strict:
        return (ne.isNull() | (os_ < ne)) & (oe.isNull() | (ns < oe))
    both_open = ne.isNull() & oe.isNull()
    n_open = ne.isNull() & oe.isNotNull() & (oe > ns)
    o_open = ne.isNotNull() & oe.isNull() & (os_ < ns)
    closed = (ne.isNotNull() & oe.isNotNull()
              & (((ns > os_) & (ns < oe)) | ((ne > os_) & (ne < oe)) | ((ns < os_) & (ne > oe))))
    return both_open | n_open | o_open | closed


def conflicting(n_start, n_end, o_start, o_end, strict: bool = False) -> bool:
    """``conflicts`` for dates in a fold; None is an open end."""
    if strict:
        return (n_end is None or o_start < n_end) and (o_end is None or n_start < o_end)
    if n_end is None or o_end is None:
        return n_end is o_end or (o_end > n_start if n_end is None else o_start < n_start)
    return o_start < n_start < o_end or o_start < n_end < o_end or (n_start < o_start and n_end > o_end)


def first_reason(*checks: tuple[Column, str]) -> Column:
    """The label of the first check whose condition holds, else null."""
    expr = None
    for cond, label in reversed(checks):
        expr = F.when(cond, F.lit(label)).otherwise(expr if expr is not None else F.lit(None).cast("string"))
    return expr


def too_long(c: str, n: int) -> Column:
    """Longer than n characters (code points), nulls passing."""
    return F.coalesce(F.char_length(F.col(c)) > n, F.lit(False))
