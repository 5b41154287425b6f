"""First-come acceptance: keep the earliest eligible row per key, in arrival order.

With one key the first row per key is ``min(_seq)`` (a partial aggregate) joined
back. With two unique keys (a SIM's code and its phone, an employee's id and tax
code) a row is accepted only if no earlier *accepted* row shares either key, which
is the greedy sequential rule. Nearly all rows are settled at once: those that are the
earliest of both their keys are accepted, and those that share a key with one of them
are not. What is left are chains of rows that share keys in turn; each connected group
of them is settled in one ordered pass, and the groups in parallel.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from simledger.functions.fold import ordered_fold
from simledger.functions.groups import smallest_reachable
from simledger.sources.tables import SEQ, stored


def _not_null(cols) -> F.Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def earliest_per_key(df: DataFrame, key: list[str]) -> DataFrame:
    """Add boolean ``_first``: the row is the earliest (by ``_seq``) of its key.

    Rows with a null key part are never first.
    """
    whole = _not_null(key)
    # Rows without a whole key repeat none; their own place keeps them from gathering in one task.
    same = Window.partitionBy(*key, F.when(~whole, F.col(SEQ)))
    return df.withColumn("_first", whole & (F.col(SEQ) == F.min(SEQ).over(same)))


def accept_first_come(df: DataFrame, eligible: F.Column, keys: list[list[str]]) -> DataFrame:
    """Add boolean ``_accepted``: eligible and not preceded by an accepted row sharing any key.

    ``df`` needs a unique ``_seq``. Ineligible rows are never accepted and block nothing.
    """
    staged = df.withColumn("_eligible", F.coalesce(eligible, F.lit(False)) & _not_null([c for k in keys for c in k]))
    if len(keys) == 1:
        cand = staged.filter("_eligible")
        first = cand.groupBy(*keys[0]).agg(F.min(SEQ).alias("_min_seq"))
        return (staged.join(first, keys[0], "left")
                .withColumn("_accepted", F.col("_eligible") & F.coalesce(F.col(SEQ) == F.col("_min_seq"), F.lit(False)))
                .drop("_min_seq", "_eligible"))

    key_cols = sorted({c for k in keys for c in k})
    rows = stored(staged.filter("_eligible").select(SEQ, *key_cols), "keyed-rows")
    firsts = rows
    for i, k in enumerate(keys):
        firsts = firsts.join(rows.groupBy(*k).agg(F.min(SEQ).alias(f"_m{i}")), k).filter(F.col(SEQ) == F.col(f"_m{i}")).drop(f"_m{i}")
    firsts = stored(firsts.select(SEQ, *key_cols), "first-rows")
    rest = rows.join(firsts.select(SEQ), SEQ, "left_anti")
    for k in keys:
        rest = rest.join(firsts.select(*k), k, "left_anti")
    rest = stored(rest, "chained-rows")
    accepted = firsts.select(SEQ)
    if not rest.isEmpty():
        accepted = accepted.unionByName(stored(_settle_chains(rest, keys), "settled-rows"))
    return (staged.join(accepted.withColumn("_acc", F.lit(True)), SEQ, "left")
            .withColumn("_accepted", F.coalesce(F.col("_acc"), F.lit(False)))
            .drop("_acc", "_eligible"))


def _settle_chains(rows: DataFrame, keys: list[list[str]]) -> DataFrame:
    """The ``_seq`` of accepted rows: each group of rows connected by keys goes through one ordered fold."""
    links = None
    for k in keys:
        part = rows.join(rows.groupBy(*k).agg(F.min(SEQ).alias("_low")), k).select(F.col(SEQ).alias("a"), F.col("_low").alias("b"))
        links = part if links is None else links.unionByName(part)
    groups = smallest_reachable(links).select(F.col("a").alias(SEQ), F.col("b").alias("_group"))
    grouped = rows.join(groups, SEQ, "left").withColumn("_group", F.coalesce("_group", SEQ))

    def make_step():
        held = {"group": None, "taken": set()}

        def step(pdf: pd.DataFrame) -> pd.DataFrame:
            accepted = []
            for group, *values in zip(pdf["_group"], *(zip(*(pdf[c] for c in k)) for k in keys)):
                if group != held["group"]:
                    held.update(group=group, taken=set())
                own = set(enumerate(values))
                accepted.append(own.isdisjoint(held["taken"]))
                if accepted[-1]:
                    held["taken"] |= own
            return pdf.loc[accepted, [SEQ]]

        return step

    return ordered_fold(grouped, ["_group"], [SEQ], make_step, f"{SEQ} long")
