"""SIM and offer lifecycle: archiving, expiry, cascades, re-keying and delete guards.

Tables are immutable snapshots: every operation returns new DataFrames (the new
active table, the grown archive, the children without removed rows) and the jobs
write them to a new folder. Moves are semi/anti-join splits on the key, and
per-SIM counts of removed rows are partial aggregates joined to the targets, so a
SIM with very many usage rows costs no more than its share of one shuffle.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simledger.catalog import AS_OF, USAGE_FEEDS
from simledger.sources.tables import load_snapshot, stored, write_tables
from simledger.session import run_dir

OFFER_KEY = ["plan_name", "sim_code"]
ARCHIVED_OFFER_KEY = ["plan_name", "sim_code", "activated_on"]
OFFER_TABLES = ("active_offers", "inactive_offers")


@dataclass
class Moved:
    outcomes: DataFrame
    tables: dict[str, DataFrame]


def archive_offers(active_offers: DataFrame, inactive_offers: DataFrame, targets: DataFrame,
                   as_of: dt.date = AS_OF) -> Moved:
    """Move target offers to the archive dated ``as_of``; refused rows stay active.

    Refused: 'bad_dates' when activated after ``as_of`` (or undated), 'duplicate'
    when the archive already holds the offer's plan, SIM and activation date.
    """
    held = inactive_offers.select(*ARCHIVED_OFFER_KEY).distinct().withColumn("_held", F.lit(True))
    t = targets.select(*OFFER_KEY, "activated_on").join(held, ARCHIVED_OFFER_KEY, "left")
    outcome = (F.when(F.col("activated_on").isNull() | (F.col("activated_on") > F.lit(as_of)), "bad_dates")
               .when(F.col("_held"), "duplicate").otherwise("archived"))
    outcomes = stored(t.select(*OFFER_KEY, "activated_on", F.lit(as_of).alias("deactivated_on"), outcome.alias("outcome")), "offer-moves")
    archived = outcomes.filter(F.col("outcome") == "archived")
    new_active = active_offers.join(archived.select(*OFFER_KEY), OFFER_KEY, "left_anti")
    new_archive = inactive_offers.unionByName(archived.select(*ARCHIVED_OFFER_KEY, "deactivated_on"))
    return Moved(outcomes, {"active_offers": new_active, "inactive_offers": new_archive})


def expiry_date(df: DataFrame, archive: DataFrame, key: list[str], runs: list[dt.date]) -> DataFrame:
    """``df`` with ``_gone``: the first of the dates ``runs`` on which ``expire_offers`` or ``expire_sims`` archives a row, else null.

    It depends only on the row's own dates and on whether ``archive`` holds its ``key``.
    """
    held = archive.select(*key).distinct().withColumn("_held", F.lit(True))
    due = F.filter(F.array(*(F.lit(day) for day in runs)), lambda day: (day >= F.col("expires_on")) & (day >= F.col("activated_on")))
    return df.join(held, key, "left").withColumn("_gone", F.when(F.col("_held").isNull(), F.array_min(due))).drop("_held")


def deactivate_offers(db: dict[str, DataFrame], plan: str, as_of: dt.date = AS_OF) -> Moved:
    """Withdraw one plan: archive every active offer of ``plan`` (exact name)."""
    targets = db["active_offers"].filter(F.col("plan_name") == F.lit(plan))
    return archive_offers(db["active_offers"], db["inactive_offers"], targets, as_of)


def expire_offers(db: dict[str, DataFrame], as_of: dt.date = AS_OF) -> Moved:
    """Archive every offer expired by ``as_of`` (the archive records ``as_of``)."""
    targets = db["active_offers"].filter(F.col("expires_on") <= F.lit(as_of))
    return archive_offers(db["active_offers"], db["inactive_offers"], targets, as_of)


def _with_counts(moves: DataFrame, tables: list[DataFrame], key: str, name: str) -> DataFrame:
    """``moves`` with the number of rows that ``tables`` hold of each archived key; 0 for the others."""
    if not tables:
        return moves.withColumn(name, F.lit(0).cast("long"))
    counts = reduce(DataFrame.union, [t.select(key) for t in tables]).groupBy(key).agg(F.count("*").alias("_n"))
    return (moves.join(counts, key, "left")
            .withColumn(name, F.when(F.col("outcome") == "archived", F.coalesce("_n", F.lit(0))).otherwise(0).cast("long")).drop("_n"))


def cascade_sim_delete(db: dict[str, DataFrame], removed: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Drop the removed SIMs' rows from both offer tables (by SIM code) and those of the four usage
    feeds that ``db`` has (by phone). Returns per-table counts and the new child tables."""
    codes = removed.select("sim_code").distinct()
    phones = removed.select("phone").distinct()
    new, counts = {}, None
    for t, key, keys in [(t, "sim_code", codes) for t in OFFER_TABLES] + [(t, "phone", phones) for t in USAGE_FEEDS if t in db]:
        df = db[t]
        hit = df.join(keys.withColumn("_hit", F.lit(True)), key, "left")
        c = hit.agg(F.sum(F.when(F.col("_hit"), 1).otherwise(0)).cast("long").alias("rows_removed"),
                    F.sum(F.when(F.col("_hit"), 0).otherwise(1)).cast("long").alias("rows_kept"))
        c = c.select(F.lit(t).alias("table_name"), F.coalesce("rows_removed", F.lit(0)).alias("rows_removed"),
                     F.coalesce("rows_kept", F.lit(0)).alias("rows_kept"))
        counts = c if counts is None else counts.unionByName(c)
        new[t] = df.join(keys, key, "left_anti")
    return counts, new


def archive_sims(db: dict[str, DataFrame], targets: DataFrame, as_of: dt.date = AS_OF) -> Moved:
    """Archive target SIMs dated ``as_of``, dropping their credit, offers and usage.

    Refused: 'bad_dates' when activated after ``as_of``, 'duplicate' when the SIM
    code is already archived; refused SIMs keep everything.
    """
    held = db["inactive_sims"].select("sim_code").distinct().withColumn("_held", F.lit(True))
    t = targets.select("sim_code", "activated_on", "phone", "tax_code").join(held, "sim_code", "left")
    outcome = (F.when(F.col("activated_on").isNull() | (F.col("activated_on") > F.lit(as_of)), "bad_dates")
               .when(F.col("_held"), "duplicate").otherwise("archived"))
    t = stored(t.withColumn("outcome", outcome).drop("_held"), "sim-moves")
    archived = t.filter(F.col("outcome") == "archived")
    counted = _with_counts(t, [db[x] for x in OFFER_TABLES], "sim_code", "offers_removed")
    outcomes = _with_counts(counted, [db[x] for x in USAGE_FEEDS if x in db], "phone", "usage_removed").select(
        "sim_code", "phone", "outcome", "offers_removed", "usage_removed")
    _, children = cascade_sim_delete(db, archived.select("sim_code", "phone"))
    tables = dict(children)
    tables["active_sims"] = db["active_sims"].join(archived.select("sim_code"), "sim_code", "left_anti")
    tables["inactive_sims"] = db["inactive_sims"].unionByName(
        archived.select("sim_code", "activated_on", F.lit(as_of).alias("deactivated_on"), "phone", "tax_code"))
    return Moved(outcomes, tables)


def orphan_sims(active_sims: DataFrame, persons: DataFrame) -> DataFrame:
    """Active SIMs whose owner is not a registered person."""
    return active_sims.join(persons.select("tax_code"), "tax_code", "left_anti")


def deactivate_sims(db: dict[str, DataFrame], targets: DataFrame, as_of: dt.date = AS_OF) -> Moved:
    return archive_sims(db, targets, as_of)


def expire_sims(db: dict[str, DataFrame], as_of: dt.date = AS_OF) -> Moved:
    return archive_sims(db, db["active_sims"].filter(F.col("expires_on") <= F.lit(as_of)), as_of)


#: (parent table, column, child tables, on delete, on key change); child columns bear the parent column's name.
REFERENCES = (
    ("persons", "tax_code", ("employees",), "blocked", "cascades"),
    ("persons", "tax_code", ("active_sims", "inactive_sims", "account_holders"), "blocked", "blocked"),
    ("employees", "tax_code", ("contracts", "degrees"), "blocked", "blocked"),
    ("plans", "plan_name", OFFER_TABLES, "blocked", "blocked"),
    ("accounts", "iban", ("account_holders", "topups"), "blocked", "blocked"),
    ("active_sims", "sim_code", OFFER_TABLES, "cascades", "blocked"),
    ("active_sims", "phone", USAGE_FEEDS, "cascades", "blocked"),
)


#: References to the shops' tables.
SHOP_REFERENCES = (
    ("sites", "site_code", ("contracts", "store_stock"), "blocked", "blocked"),
    ("phone_models", "model_name", ("store_stock",), "blocked", "blocked"),
)


def find_blocked_changes(db: dict[str, DataFrame], parent: str, keys: DataFrame, action: str = "delete") -> DataFrame:
    """The tables of ``db`` whose rows forbid deleting or re-keying rows of ``parent``, with the number of those rows.

    ``keys`` has one column, named as the parent's, with the keys concerned; ``action`` is 'delete'
    or 'key_change'. Where a reference cascades, the rows it would take along are guarded in turn:
    a person's new tax code also reaches the employee, whose contracts forbid it.
    """
    if action not in ("delete", "key_change"):
        raise ValueError(f"action must be 'delete' or 'key_change', not {action!r}")
    references, (column,), found = (*REFERENCES, *SHOP_REFERENCES), keys.columns, []

    def guard(table: str, rows: DataFrame) -> None:
        """Collect what refers to ``rows`` of ``table``: their ``_key`` and the columns that others may refer to."""
        for owner, on, children, on_delete, on_key_change in references:
            if owner == table and on in rows.columns:
                values = rows.select("_key", on).distinct()
                for child in (c for c in children if c in db):
                    held = db[child].join(values, on)
                    if (on_delete if action == "delete" else on_key_change) == "blocked":
                        found.append(held.groupBy("_key").agg(F.count("*").alias("child_rows")).select(F.col("_key").alias(column), F.lit(child).alias("table_name"), "child_rows"))
                    else:
                        reached = {r[1] for r in references if r[0] == child} & ({on} if action == "key_change" else set(held.columns))
                        guard(child, held.select("_key", *sorted(reached)))

    own = {r[1] for r in references if r[0] == parent} & ({column} if action == "key_change" else set(db[parent].columns))
    guard(parent, db[parent].join(keys.distinct(), column, "left_semi").select(F.col(column).alias("_key"), *sorted(own)))
    if not found:
        return keys.limit(0).select(column, F.lit("").alias("table_name"), F.lit(0).cast("long").alias("child_rows"))
    # One key may reach a table on several ways.
    return reduce(DataFrame.unionByName, found).groupBy(column, "table_name").agg(F.sum("child_rows").alias("child_rows"))


def parent_change_impact(db: dict[str, DataFrame]) -> DataFrame:
    """For every parent value that other rows refer to: who refers, how often, and what a
    delete or key change would meet. Children are counted before they meet their parents."""
    out = None
    for parent, column, children, on_delete, on_key_change in REFERENCES:
        for child in children:
            part = (db[child].groupBy(column).agg(F.count(F.lit(1)).alias("child_rows"))
                    .join(db[parent].select(column), column, "left_semi")
                    .select(F.lit(parent).alias("parent_table"), F.lit(column).alias("parent_column"), F.col(column).alias("parent_key"),
                            F.lit(child).alias("child_table"), "child_rows", F.lit(on_delete).alias("on_delete"),
                            F.lit(on_key_change).alias("on_key_change")))
            out = part if out is None else out.unionByName(part)
    return out


def run_parent_change_impact(spark: SparkSession, path: str) -> DataFrame:
    tables = {t for parent, _, children, _, _ in REFERENCES for t in (parent, *children)}
    return parent_change_impact(load_snapshot(spark, path, sorted(tables)))


PARENT_CHANGE_IMPACT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{p}' AS parent_table, '{c}' AS parent_column, {c} AS parent_key, '{t}' AS child_table, count(*) AS child_rows, "
    f"'{d}' AS on_delete, '{k}' AS on_key_change FROM {t} WHERE {c} IN (SELECT {c} FROM {p}) GROUP BY {c}"
    for p, c, children, d, k in REFERENCES for t in children)


#: Tables whose references to a person don't follow a change of the tax code.
FIXED_REFERENCES = ("active_sims", "inactive_sims", "account_holders", "contracts", "degrees")


def _refused_along_chains(entries: DataFrame) -> DataFrame:
    """``entries`` (old, next, refused) with ``refused`` passed back along the chains of ``next``.

    A change into a code that is only given up if its own change happens is refused with it.
    Each round looks twice as far ahead, so the number of rounds grows with the logarithm of
    the longest chain; a ring without a refused member stays as it is.
    """
    refused = -1
    while True:
        entries = stored(entries, "key-chains")
        before, refused = refused, entries.filter("refused").count()
        if refused == before:
            return entries
        ahead = entries.select(F.col("old").alias("next"), F.col("refused").alias("_refused"), F.col("next").alias("_next"))
        entries = entries.join(ahead, "next", "left").select(
            "old", F.col("_next").alias("next"), (F.col("refused") | F.coalesce("_refused", F.lit(False))).alias("refused"))


def rekey_persons(db: dict[str, DataFrame], mapping: DataFrame) -> Moved:
    """Change tax codes in persons and employees by ``mapping(old_tax_code, new_tax_code)``.

    'blocked' when a row that doesn't follow the change references the old code;
    'duplicate' when another entry has the same old or new code, or the new code belongs to
    a person and isn't given up (its own entry is missing, refused or maps it to itself);
    else 'changed'. So different persons keep different codes.
    """
    fixed = None
    for t in FIXED_REFERENCES:
        if t in db:
            part = db[t].select(F.col("tax_code").alias("old_tax_code"))
            fixed = part if fixed is None else fixed.unionByName(part)
    m = mapping.select("old_tax_code", "new_tax_code").distinct()
    m = m.join(fixed.distinct().withColumn("_blocked", F.lit(True)), "old_tax_code", "left") if fixed is not None else m.withColumn("_blocked", F.lit(None).cast("boolean"))
    claims = m.groupBy("new_tax_code").agg((F.count(F.lit(1)) > 1).alias("_claimed"))
    split = m.groupBy("old_tax_code").agg((F.count(F.lit(1)) > 1).alias("_split"))
    taken = db["persons"].select(F.col("tax_code").alias("new_tax_code")).distinct().withColumn("_taken", F.lit(True))
    moving = split.select(F.col("old_tax_code").alias("new_tax_code"), F.lit(True).alias("_moving"))
    m = (m.join(claims, "new_tax_code").join(split, "old_tax_code").join(taken, "new_tax_code", "left").join(moving, "new_tax_code", "left")
         .withColumn("_clash", F.col("_claimed") | F.col("_split") | (F.col("old_tax_code") == F.col("new_tax_code"))
                     | (F.coalesce("_taken", F.lit(False)) & F.col("_moving").isNull())))
    m = stored(m, "key-changes")
    chains = _refused_along_chains(m.groupBy(F.col("old_tax_code").alias("old")).agg(
        F.max(F.when(F.col("_taken"), F.col("new_tax_code"))).alias("next"),
        F.max(F.coalesce(F.col("_blocked"), F.lit(False)) | F.col("_clash")).alias("refused")))
    outcomes = (m.join(chains.select(F.col("old").alias("old_tax_code"), "refused"), "old_tax_code")
                .select("old_tax_code", "new_tax_code",
                        F.when(F.col("_blocked"), "blocked").when(F.col("refused"), "duplicate").otherwise("changed").alias("outcome")))
    changed = outcomes.filter(F.col("outcome") == "changed").select(
        F.col("old_tax_code").alias("tax_code"), F.col("new_tax_code").alias("_new"))
    tables = {}
    for t in ("persons", "employees"):
        df = db[t]
        tables[t] = (df.join(changed, "tax_code", "left")
                     .withColumn("tax_code", F.coalesce(F.col("_new"), F.col("tax_code"))).select(*df.columns))
    return Moved(outcomes, tables)


# ---------------------------------------------------------------- jobs over a snapshot folder

def _write_move(spark: SparkSession, job: str, moved: Moved, out: str | None) -> DataFrame:
    out = out or run_dir(spark, job)
    outcomes = stored(moved.outcomes, "outcomes")
    write_tables({f"{out}/{name}": df for name, df in moved.tables.items()} | {f"{out}/refused": outcomes.filter(F.col("outcome") != "archived")})
    return outcomes


def run_deactivate_offers(spark: SparkSession, path: str, plan: str = "PROMO1", as_of: dt.date = AS_OF,
                          out: str | None = None) -> DataFrame:
    db = load_snapshot(spark, path, ("active_offers", "inactive_offers"))
    return _write_move(spark, "deactivate_offers", deactivate_offers(db, plan, as_of), out)


def run_expire_offers(spark: SparkSession, path: str, as_of: dt.date = AS_OF, out: str | None = None) -> DataFrame:
    db = load_snapshot(spark, path, ("active_offers", "inactive_offers"))
    return _write_move(spark, "expire_offers", expire_offers(db, as_of), out)


_SIM_TABLES = ("active_sims", "inactive_sims", "active_offers", "inactive_offers") + USAGE_FEEDS


def run_deactivate_sims(spark: SparkSession, path: str, as_of: dt.date = AS_OF, out: str | None = None) -> DataFrame:
    """Archive the SIMs of owners who are not registered persons."""
    db = load_snapshot(spark, path, _SIM_TABLES + ("persons",))
    moved = deactivate_sims(db, orphan_sims(db["active_sims"], db["persons"]), as_of)
    return _write_move(spark, "deactivate_sims", moved, out)


def run_expire_sims(spark: SparkSession, path: str, as_of: dt.date = AS_OF, out: str | None = None) -> DataFrame:
    db = load_snapshot(spark, path, _SIM_TABLES)
    return _write_move(spark, "expire_sims", expire_sims(db, as_of), out)


def run_cascade_sim_delete(spark: SparkSession, path: str, as_of: dt.date = AS_OF, out: str | None = None) -> DataFrame:
    """Remove the dependants of SIMs expired by ``as_of`` and count them per table."""
    out = out or run_dir(spark, "cascade_sim_delete")
    db = load_snapshot(spark, path, _SIM_TABLES)
    removed = db["active_sims"].filter(F.col("expires_on") <= F.lit(as_of)).select("sim_code", "phone")
    counts, children = cascade_sim_delete(db, removed)
    write_tables({f"{out}/{name}": df for name, df in children.items()})
    return counts


def run_find_blocked_changes(spark: SparkSession, path: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Which tables block deleting the persons registered below the customer age."""
    from simledger.catalog import CUSTOMER_MIN_AGE
    from simledger.functions.columns import younger_than

    db = load_snapshot(spark, path, ("persons", "employees", "active_sims", "inactive_sims"))
    keys = db["persons"].filter(younger_than("birth_date", as_of, CUSTOMER_MIN_AGE)).select("tax_code")
    return find_blocked_changes(db, "persons", keys)


def run_rekey_persons(spark: SparkSession, path: str, mapping: DataFrame, out: str | None = None) -> DataFrame:
    db = load_snapshot(spark, path, ("persons", "employees", *FIXED_REFERENCES))
    moved = rekey_persons(db, mapping)
    out = out or run_dir(spark, "rekey_persons")
    outcomes = stored(moved.outcomes, "outcomes")
    write_tables({f"{out}/{name}": df for name, df in moved.tables.items()})
    return outcomes


# ---------------------------------------------------------------- the same moves in SQL

def _offer_move_sql(where: str) -> str:
    return f"""
SELECT o.plan_name, o.sim_code, o.activated_on, DATE '2025-02-01' AS deactivated_on,
  CASE WHEN o.activated_on IS NULL OR o.activated_on > DATE '2025-02-01' THEN 'bad_dates'
       WHEN EXISTS (SELECT 1 FROM inactive_offers i WHERE i.plan_name = o.plan_name AND i.sim_code = o.sim_code
                    AND i.activated_on = o.activated_on) THEN 'duplicate'
       ELSE 'archived' END AS outcome
FROM active_offers o WHERE {where}
"""


EXPIRE_OFFERS_SQL = _offer_move_sql("o.expires_on <= DATE '2025-02-01'")
DEACTIVATE_OFFERS_SQL = _offer_move_sql("o.plan_name = 'PROMO1'")


def _sim_move_sql(where: str) -> str:
    usage = " + ".join(f"(SELECT count(*) FROM {t} u WHERE u.phone = t.phone)" for t in USAGE_FEEDS)
    return f"""
WITH t AS (
  SELECT s.sim_code, s.phone,
    CASE WHEN s.activated_on IS NULL OR s.activated_on > DATE '2025-02-01' THEN 'bad_dates'
         WHEN s.sim_code IN (SELECT sim_code FROM inactive_sims) THEN 'duplicate'
         ELSE 'archived' END AS outcome
  FROM active_sims s WHERE {where})
SELECT sim_code, phone, outcome,
  CASE WHEN outcome = 'archived' THEN (SELECT count(*) FROM active_offers o WHERE o.sim_code = t.sim_code)
       + (SELECT count(*) FROM inactive_offers o WHERE o.sim_code = t.sim_code) ELSE 0 END AS offers_removed,
  CASE WHEN outcome = 'archived' THEN {usage} ELSE 0 END AS usage_removed
FROM t
"""


EXPIRE_SIMS_SQL = _sim_move_sql("s.expires_on <= DATE '2025-02-01'")
DEACTIVATE_SIMS_SQL = _sim_move_sql("NOT EXISTS (SELECT 1 FROM persons p WHERE p.tax_code = s.tax_code)")

CASCADE_SIM_DELETE_SQL = "WITH r AS (SELECT sim_code, phone FROM active_sims WHERE expires_on <= DATE '2025-02-01')\n" + \
    "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, sum(CASE WHEN x.{k} IN (SELECT {k} FROM r) THEN 1 ELSE 0 END) AS rows_removed, "
        f"sum(CASE WHEN x.{k} IN (SELECT {k} FROM r) THEN 0 ELSE 1 END) AS rows_kept FROM {t} x"
        for t, k in [(t, "sim_code") for t in OFFER_TABLES] + [(t, "phone") for t in USAGE_FEEDS])

FIND_BLOCKED_CHANGES_SQL = ("WITH k AS (SELECT DISTINCT tax_code FROM persons "
                            "WHERE (DATE '2025-02-01' - birth_date) * 4 < 1461 * 12)\n" + "\nUNION ALL\n".join(
                                f"SELECT tax_code, '{t}' AS table_name, count(*) AS child_rows FROM {t} "
                                f"WHERE tax_code IN (SELECT tax_code FROM k) GROUP BY tax_code"
                                for t in ("employees", "active_sims", "inactive_sims")))
