"""Requests to delete or renumber parent rows, carried out in order.

Each request meets the tables as the ones before left them, but few requests can touch the
same rows. Those that share a key, directly or along a chain of new keys and SIMs, form a
group. Spark finds the groups, gathers for each the few rows and child counts that its
requests can meet, and settles it in one ordered pass; groups run in parallel. Usage and
offers are never moved: they are counted before the pass and filtered after it.

Plans and accounts come second. The offers and top-ups that hold them can go with a deleted
SIM, so a key is free from the last of these deletes on.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from dataclasses import dataclass
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simledger.catalog import AS_OF, USAGE_FEEDS
from simledger.functions.fold import ordered_fold
from simledger.functions.groups import smallest_reachable
from simledger.operators.lifecycle import OFFER_TABLES, REFERENCES, SHOP_REFERENCES, Moved
from simledger.operators.retail import SHOP_TABLES, read_office_records
from simledger.session import run_dir
from simledger.sources.tables import load_snapshot, stored, table_path, write_tables

#: Parent tables with one key that others refer to; active SIMs have two.
SINGLE_KEYS = {parent: column for parent, column, *_ in (*REFERENCES, *SHOP_REFERENCES) if parent != "active_sims"}
SIM_KEYS = ("sim_code", "phone")
#: Parents whose children can go with a deleted SIM.
FREED_BY_SIMS = ("plans", "accounts")
#: Child rows that no request removes.
NEVER = (1 << 63) - 1

_FACTS = ("_group", "kind", "request_id", "table_name", "column_name", "old_key", "new_key", "row_count", "until", "undated")
_RESULT = ("request_id long, outcome string, rows_changed long, table_name string, was_first string, was_second string, "
           "first string, second string, gone boolean")


@dataclass
class Row:
    """Equal keys of a parent table: where they were, where they are, and how many rows have them."""

    table: str
    was: tuple[str | None, str | None]
    keys: dict[str, str | None]
    count: int
    undated: bool


class Group:
    """What the requests of one group can meet, as those so far left it."""

    def __init__(self):
        self.rows: dict[tuple, list[Row]] = defaultdict(list)
        self.held_until: dict[tuple, int] = {}
        self.carried: dict[tuple, int] = defaultdict(int)
        self.archived: set[str] = set()

    def learn(self, fact) -> None:
        place = (fact.table_name, fact.column_name, fact.old_key)
        if fact.kind == "row":
            keys = dict(zip(SIM_KEYS, (fact.old_key, fact.new_key))) if fact.table_name == "active_sims" else {fact.column_name: fact.old_key}
            self._place(Row(fact.table_name, (fact.old_key, fact.new_key), keys, fact.row_count, fact.undated))
        elif fact.kind == "held":
            self.held_until[place] = max(fact.until, self.held_until.get(place, fact.until))
        elif fact.kind == "carried":
            self.carried[place] += fact.row_count
        else:
            self.archived.add(fact.old_key)

    def _place(self, row: Row) -> None:
        for column, key in row.keys.items():
            if key is not None:
                self.rows[row.table, column, key].append(row)

    def _lift(self, row: Row) -> None:
        for column, key in row.keys.items():
            if key is not None:
                self.rows[row.table, column, key].remove(row)

    def settle(self, r) -> tuple[str, int, list[Row]]:
        """Outcome of a request, the rows it changed with all that went along, and the parent rows among them."""
        place = (r.table_name, r.column_name, r.old_key)
        rows = list(self.rows.get(place, ()))
        if not rows:
            return "unknown", 0, []
        staff = list(self.rows.get(("employees", r.column_name, r.old_key), ())) if r.table_name == "persons" else []
        held = lambda table: self.held_until.get((table, r.column_name, r.old_key), r.request_id) > r.request_id
        if r.new_key is None:
            return ("blocked", 0, []) if staff or held(r.table_name) else self._delete(rows)
        moving = rows + staff
        if self.carried.get(place) or any(held(row.table) for row in moving):
            return "blocked", 0, []
        if any(self.rows.get((row.table, r.column_name, r.new_key)) for row in moving):
            return "taken", 0, []
        if r.table_name == "employees" and not self.rows.get(("persons", r.column_name, r.new_key)):
            return "no_person", 0, []
        for row in moving:
            self._lift(row)
            row.keys[r.column_name] = r.new_key
        for row in moving:
            self._place(row)
        return "done", sum(row.count for row in moving), moving

    def _delete(self, rows: list[Row]) -> tuple[str, int, list[Row]]:
        sims = [row for row in rows if row.table == "active_sims"]
        if any(row.undated for row in sims):
            return "bad_dates", 0, []
        if any(row.keys["sim_code"] in self.archived for row in sims):
            return "duplicate", 0, []
        changed = sum(row.count for row in rows)
        for row in rows:
            self._lift(row)
        for row in sims:
            changed += sum(self.carried.pop(("active_sims", column, key), 0) for column, key in row.keys.items())
            if row.keys["sim_code"] is not None:
                self.archived.add(row.keys["sim_code"])
        return "done", changed, rows


def _settle_groups(facts: DataFrame) -> DataFrame:
    """A row with an outcome for each request, and one without for each parent row that it moved or deleted."""
    def make_step():
        now = {"group": None, "state": Group()}

        def step(pdf: pd.DataFrame) -> pd.DataFrame:
            out = []
            for r in pdf.itertuples(index=False, name="Fact"):
                if r[0] != now["group"]:
                    now.update(group=r[0], state=Group())
                if r.kind != "request":
                    now["state"].learn(r)
                    continue
                outcome, changed, rows = now["state"].settle(r)
                out.append((r.request_id, outcome, changed, None, None, None, None, None, False))
                for row in rows:
                    first, second = (*row.keys.values(), None)[:2]
                    out.append((r.request_id, None, 0, row.table, *row.was, first, second, r.new_key is None))
            return pd.DataFrame(out, columns=[c.split()[0] for c in _RESULT.split(", ")])

        return step

    return ordered_fold(facts.withColumn("asks", F.col("kind") == "request"), ["_group"], ["asks", "request_id"], make_step, _RESULT)


def _facts(df: DataFrame, kind: str, **columns) -> DataFrame:
    """``df`` with the columns of facts, those not given empty."""
    empty = {"request_id": F.lit(0), "table_name": F.lit(None), "column_name": F.lit(None), "old_key": F.lit(None), "new_key": F.lit(None),
             "row_count": F.lit(0), "until": F.lit(0), "undated": F.lit(False)}
    kinds = {"request_id": "long", "row_count": "long", "until": "long", "undated": "boolean"}
    values = {**empty, **columns, "kind": F.lit(kind), "_group": F.col("_group")}
    return df.select(*(values[c].cast(kinds.get(c, "long" if c == "_group" else "string")).alias(c) for c in _FACTS))


def _group_keys(requests: DataFrame, sims: DataFrame) -> DataFrame:
    """(column_name, key, _group): every key that a request or one of its SIMs has."""
    asked = requests.select("column_name", F.explode(F.array("old_key", "new_key")).alias("key"))
    owned = sims.select(F.explode(F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).alias("key")) for c in SIM_KEYS))).alias("k")).select("k.*")
    number = lambda column, key: F.xxhash64(column, F.col(key))
    links = (requests.where("old_key is not null and new_key is not null").select(number("column_name", "old_key").alias("a"), number("column_name", "new_key").alias("b"))
             .unionByName(sims.where("sim_code is not null and phone is not null").select(
                 number(F.lit("sim_code"), "sim_code").alias("a"), number(F.lit("phone"), "phone").alias("b"))))
    # Keys whose hashes collide only share a group.
    keys = asked.unionByName(owned).where("column_name is not null and key is not null").distinct().withColumn("a", number("column_name", "key"))
    return stored(keys.join(smallest_reachable(links), "a", "left").select("column_name", "key", F.coalesce("b", "a").alias("_group")), "request-keys")


def _settle(db: dict[str, DataFrame], requests: DataFrame, sims: DataFrame, keys: DataFrame, parents: tuple[str, ...],
            dropped: DataFrame | None = None) -> DataFrame:
    """Settle ``requests`` on ``parents``; ``dropped`` tells which keys of SIMs went, and by which request."""
    known = lambda column: keys.where(F.col("column_name") == column).select(F.col("key").alias(column), "_group")
    facts = [_facts(requests.join(keys.withColumnRenamed("key", "old_key"), ["column_name", "old_key"], "left").fillna(0, ["_group"]), "request",
                    **{c: F.col(c) for c in ("request_id", "table_name", "column_name", "old_key", "new_key")})]
    for parent in parents:
        if parent == "active_sims":
            grouped = sims.join(known("sim_code"), "sim_code", "left").join(known("phone").withColumnRenamed("_group", "_other"), "phone", "left")
            facts.append(_facts(grouped.withColumn("_group", F.coalesce("_group", "_other")), "row", table_name=F.lit(parent), old_key=F.col("sim_code"),
                                new_key=F.col("phone"), row_count=F.col("row_count"), undated=F.col("undated")))
            facts.append(_facts(db["inactive_sims"].join(known("sim_code"), "sim_code").select("sim_code", "_group").distinct(), "archived", old_key=F.col("sim_code")))
        else:
            column = SINGLE_KEYS[parent]
            rows = db[parent].join(known(column), column).groupBy("_group", column).agg(F.count("*").alias("row_count"))
            facts.append(_facts(rows, "row", table_name=F.lit(parent), column_name=F.lit(column), old_key=F.col(column), row_count=F.col("row_count")))
    for parent, column, children, on_delete, _ in (*REFERENCES, *SHOP_REFERENCES):
        for child in children if parent in parents else ():
            if child in SINGLE_KEYS:  # settled as a parent itself
                continue
            rows, until = db[child].join(known(column), column), F.lit(NEVER)
            by = "sim_code" if child in OFFER_TABLES else "phone"
            if dropped is not None and child in (*OFFER_TABLES, *USAGE_FEEDS):
                rows = rows.join(dropped.where(F.col("column_name") == by).select(F.col("key").alias(by), "dropped_by"), by, "left")
                until = F.coalesce("dropped_by", until)
            counts = rows.groupBy("_group", column).agg(F.count("*").alias("row_count"), F.max(until).alias("until"))
            facts.append(_facts(counts, "carried" if on_delete == "cascades" else "held", table_name=F.lit(parent), column_name=F.lit(column),
                                old_key=F.col(column), row_count=F.col("row_count"), until=F.col("until")))
    return stored(_settle_groups(reduce(DataFrame.unionByName, facts)), "settled-requests")


def apply_change_requests(db: dict[str, DataFrame], requests: DataFrame, as_of: dt.date = AS_OF) -> Moved:
    """Carry out ``requests`` (request_id, table_name, column_name, old_key, new_key) in order of their ids.

    A request concerns the rows of a parent table whose key column equals ``old_key``; without a
    ``new_key`` they are deleted, else they get it. It happens wholly or not at all. The outcome is
    the first of these that applies: 'unknown' (no such parent column or row, or no ``old_key``),
    'blocked' (child rows forbid it), 'taken' (other rows have the new key), 'no_person' (a member of
    staff would get a tax code that no person has), 'bad_dates' or 'duplicate' (the archive refuses a
    deleted SIM), 'done'. Outcomes have the rows deleted or changed, those that follow a parent
    included. ``tables`` are those of ``db`` as the last request leaves them. Request ids are unique.
    """
    requests = stored(requests.select("request_id", "table_name", "column_name", "old_key", "new_key"), "change-requests")
    asked = requests.where("table_name = 'active_sims'").select("column_name", F.explode(F.array("old_key", "new_key")).alias("key")).distinct()
    sims = db["active_sims"]
    for column in SIM_KEYS:
        sims = sims.join(asked.where(F.col("column_name") == column).select(F.col("key").alias(column), F.lit(True).alias(f"_by_{column}")), column, "left")
    undated = F.col("activated_on").isNull() | (F.col("activated_on") > F.lit(as_of))
    sims = stored(sims.where("_by_sim_code or _by_phone").groupBy(*SIM_KEYS).agg(F.count("*").alias("row_count"), F.max(undated).alias("undated")), "requested-sims")
    keys = _group_keys(requests, sims)

    later = F.coalesce(F.col("table_name").isin(*FREED_BY_SIMS), F.lit(False))
    settled = _settle(db, requests.where(~later), sims, keys, ("active_sims", *(t for t in SINGLE_KEYS if t not in FREED_BY_SIMS)))
    gone = settled.where("gone and table_name = 'active_sims'")
    places = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(at).alias("key")) for c, at in zip(SIM_KEYS, ("first", "second"))))
    dropped = stored(gone.select("request_id", F.explode(places).alias("k")).where("k.key is not null")
                     .groupBy("k.column_name", "k.key").agg(F.min("request_id").alias("dropped_by")), "dropped-sims")
    settled = settled.unionByName(_settle(db, requests.where(later), sims, keys, FREED_BY_SIMS, dropped))

    last = F.max_by(F.struct("first", "second", "gone"), "request_id").alias("now")
    moves = stored(settled.where("outcome is null").groupBy("table_name", "was_first", "was_second").agg(last).select("table_name", "was_first", "was_second", "now.*"), "moved-keys")
    tables = dict(db)
    for table, column in SINGLE_KEYS.items():
        own = moves.where(F.col("table_name") == table).select(F.col("was_first").alias(column), "first", "gone")
        kept = db[table].join(own, column, "left").where("gone is null or not gone")
        tables[table] = kept.withColumn(column, F.coalesce("first", column)).select(*db[table].columns)
    own = moves.where("table_name = 'active_sims'").select("was_first", "was_second", "first", "second", "gone")
    met = db["active_sims"].join(own, F.col("sim_code").eqNullSafe(F.col("was_first")) & F.col("phone").eqNullSafe(F.col("was_second")), "left")
    met = met.withColumns({"sim_code": F.coalesce("first", "sim_code"), "phone": F.coalesce("second", "phone")})
    tables["active_sims"] = met.where("gone is null or not gone").select(*db["active_sims"].columns)
    tables["inactive_sims"] = db["inactive_sims"].unionByName(
        met.where("gone").select("sim_code", "activated_on", F.lit(as_of).alias("deactivated_on"), "phone", "tax_code"))
    for children, column in ((OFFER_TABLES, "sim_code"), (USAGE_FEEDS, "phone")):
        for child in children:
            tables[child] = db[child].join(dropped.where(F.col("column_name") == column).select(F.col("key").alias(column)), column, "left_anti").select(*db[child].columns)
    return Moved(settled.where("outcome is not null").select("request_id", "outcome", "rows_changed"), tables)


def run_apply_change_requests(spark: SparkSession, path: str, as_of: dt.date = AS_OF, out: str | None = None) -> DataFrame:
    """Carry out the office's change requests; write every table as they leave it, and the refused requests."""
    out = out or run_dir(spark, "apply_change_requests")
    names = {t for parent, _, children, *_ in REFERENCES for t in (parent, *children)}
    db = load_snapshot(spark, path, sorted(names)) | {t: read_office_records(spark, path, t).drop("_seq") for t in SHOP_TABLES}
    records = spark.read.parquet(table_path(path, "office_records")).where("record_type = 'change_requests'")
    moved = apply_change_requests(db, records.withColumnRenamed("record_id", "request_id"), as_of)
    outcomes = stored(moved.outcomes, "outcomes")
    write_tables({table_path(out, name): df for name, df in moved.tables.items()} | {f"{out}/refused": outcomes.where("outcome != 'done'")})
    return outcomes
