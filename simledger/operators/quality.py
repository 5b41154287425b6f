"""Data-quality audits.

Each audit scans a table once and returns violation rows ``(table_name, rule,
row_key)`` (some add the offending values). A table's rules are evaluated together:
the labels of the failing rules form an array that is exploded, so an audit over
many columns is still one pass. Key and reference audits are aggregate-then-join
plans (partial aggregation before the shuffle), which stay balanced when one key
holds a large share of the rows.
"""

from __future__ import annotations

import datetime as dt
from functools import partial, reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from simledger.catalog import (AS_OF, CUSTOMER_MIN_AGE, DAY_MICROS, EMPLOYEE_MIN_AGE, SNAPSHOT_TABLES, TABLES)
from simledger.functions.columns import conflicting, conflicts, days_lived, row_key, younger_than
from simledger.functions.fold import ordered_fold
from simledger.sources.tables import SEQ, load_snapshot, read_table, write_parquet
from simledger.session import run_dir

VIOLATION_COLS = ["table_name", "rule", "row_key"]
#: Conditions that a row must not meet, and the name of each.
Rules = list[tuple[Column, str]]


def _explode_rules(df: DataFrame, table: str, checks: Rules) -> DataFrame:
    if not checks:
        return df.sparkSession.createDataFrame([], "table_name string, rule string, row_key string")
    labels = F.array(*[F.when(cond, F.lit(label)) for cond, label in checks])
    failed = F.filter(labels, lambda x: x.isNotNull())
    return (df.select(F.lit(table).alias("table_name"), F.explode(failed).alias("rule"),
                      row_key(table).alias("row_key")))


def required_rules(table: str) -> Rules:
    spec = TABLES[table]
    return [(F.col(c.name).isNull(), f"required:{c.name}") for c in spec.columns if c.required or c.name in spec.key]


def type_rules(table: str) -> Rules:
    rules = []
    for c in TABLES[table].columns:
        if c.max_len is not None:
            rules.append((F.char_length(c.name) > c.max_len, f"too_long:{c.name}"))
        if c.micros:
            rules.append(((F.col(c.name) < 0) | (F.col(c.name) > DAY_MICROS), f"out_of_range:{c.name}"))
    return rules


def range_rules(table: str) -> Rules:
    return [(F.col(c.name) < c.min_value, f"range:{c.name}") for c in TABLES[table].columns if c.min_value is not None]


def enum_rules(table: str) -> Rules:
    return [(F.col(c.name).isNotNull() & ~F.col(c.name).isin(*c.enum), f"enum:{c.name}") for c in TABLES[table].columns if c.enum]


def check_required(df: DataFrame, table: str) -> DataFrame:
    """A required or key column is null (empty strings are not null)."""
    return _explode_rules(df, table, required_rules(table))


def check_types(df: DataFrame, table: str) -> DataFrame:
    """A string longer than declared, or a time or duration outside one day."""
    return _explode_rules(df, table, type_rules(table))


def check_ranges(df: DataFrame, table: str) -> DataFrame:
    """A quantity below its lower bound; null passes."""
    return _explode_rules(df, table, range_rules(table))


def check_enums(df: DataFrame, table: str) -> DataFrame:
    """A non-null enumerated value outside its list (compared exactly)."""
    return _explode_rules(df, table, enum_rules(table))


def _key_sets(table: str) -> list[tuple[str, ...]]:
    spec = TABLES[table]
    return [spec.key, *spec.unique]


def check_unique(df: DataFrame, table: str) -> DataFrame:
    """Rows repeating a primary or unique key of an earlier row (in ``_seq`` order).

    For the primary key the copies share their row key, so the n - 1 later copies
    are counted per key with a partial aggregate. For another unique column the
    first row per value is found by ``min(_seq)`` and the later rows joined to it.
    """
    spec = TABLES[table]
    parts = []
    for cols in _key_sets(table):
        rule = "unique:" + ",".join(cols)
        present = df.filter(F.lit(True) if not cols else
                            F.expr(" AND ".join(f"`{c}` IS NOT NULL" for c in cols)))
        if tuple(cols) == tuple(spec.key):
            rep = (present.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
                   .select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                           row_key(table).alias("row_key"), F.explode(F.sequence(F.lit(2), F.col("_n"))).alias("_i")))
            parts.append(rep.select(*VIOLATION_COLS))
        else:
            first = present.groupBy(*cols).agg(F.min(SEQ).alias("_first"))
            later = (present.join(first, list(cols)).filter(F.col(SEQ) != F.col("_first"))
                     .select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), row_key(table).alias("row_key")))
            parts.append(later)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_references(db: dict[str, DataFrame], tables=SNAPSHOT_TABLES) -> DataFrame:
    """Child rows whose non-null reference matches no parent row (exact match)."""
    parts = []
    for t in tables:
        for child_col, parent, parent_col in TABLES[t].references:
            if parent not in db or t not in db:
                continue
            keys = db[parent].select(F.col(parent_col).alias("_parent"))
            child = db[t].filter(F.col(child_col).isNotNull())
            orphans = child.join(keys, child[child_col] == keys["_parent"], "left_anti")
            parts.append(orphans.select(F.lit(t).alias("table_name"), F.lit(f"ref:{child_col}").alias("rule"),
                                        row_key(t).alias("row_key")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_person_age(persons: DataFrame, as_of: dt.date = AS_OF, years: int = CUSTOMER_MIN_AGE) -> DataFrame:
    """Persons younger than ``years`` on ``as_of`` (days / 365.25); a null birth date passes."""
    return (persons.filter(younger_than("birth_date", as_of, years))
            .select(F.lit("persons").alias("table_name"), F.lit("age").alias("rule"),
                    row_key("persons").alias("row_key"), days_lived("birth_date", as_of).alias("days_lived")))


def check_employee_age(employees: DataFrame, persons: DataFrame, as_of: dt.date = AS_OF,
                       years: int = EMPLOYEE_MIN_AGE) -> DataFrame:
    """Employees whose linked person is younger than ``years``; a missing person passes."""
    young = persons.filter(younger_than("birth_date", as_of, years)).select("tax_code")
    return (employees.join(young, "tax_code", "left_semi")
            .select(F.lit("employees").alias("table_name"), F.lit("age").alias("rule"),
                    row_key("employees").alias("row_key"), "employee_id"))


def _dated(df: DataFrame, table: str, cond: Column, a: str, b: str) -> DataFrame:
    return df.filter(cond).select(F.lit(table).alias("table_name"), F.lit("dates").alias("rule"),
                                  row_key(table).alias("row_key"), a, b)


def _starts_late(end: str, start: str = "activated_on") -> Column:
    return F.col(start) > F.col(end)


def _archive_dates_bad(as_of: dt.date) -> Column:
    return _starts_late("deactivated_on") | (F.col("deactivated_on") > F.lit(as_of))


def date_rule(table: str, as_of: dt.date = AS_OF) -> Column | None:
    """Whether the dates of a row contradict each other; an open end passes. None for tables without such a rule."""
    return {"contracts": _starts_late("end_date", "start_date"), "active_sims": _starts_late("expires_on"), "active_offers": _starts_late("expires_on"),
            "inactive_sims": _archive_dates_bad(as_of), "inactive_offers": _archive_dates_bad(as_of)}.get(table)


def check_contract_dates(contracts: DataFrame) -> DataFrame:
    """Contracts whose end date is set and before the start; equal dates pass."""
    return _dated(contracts, "contracts", date_rule("contracts"), "start_date", "end_date")


def check_active_sim_dates(active_sims: DataFrame) -> DataFrame:
    return _dated(active_sims, "active_sims", date_rule("active_sims"), "activated_on", "expires_on")


def check_inactive_sim_dates(inactive_sims: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    return _dated(inactive_sims, "inactive_sims", date_rule("inactive_sims", as_of), "activated_on", "deactivated_on")


def check_active_offer_dates(active_offers: DataFrame) -> DataFrame:
    return _dated(active_offers, "active_offers", date_rule("active_offers"), "activated_on", "expires_on")


def check_inactive_offer_dates(inactive_offers: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    return _dated(inactive_offers, "inactive_offers", date_rule("inactive_offers", as_of), "activated_on", "deactivated_on")


def check_degree_faculty(degrees: DataFrame) -> DataFrame:
    """Diplomas that name a faculty (levels compared exactly)."""
    return (degrees.filter((F.col("level") == "diploma") & F.col("faculty").isNotNull())
            .select(F.lit("degrees").alias("table_name"), F.lit("faculty").alias("rule"),
                    F.col("degree_id").cast("string").alias("row_key"), "degree_id", "faculty"))


# ---------------------------------------------------------------- contract overlap

# Width of the time buckets of the closed-contract interval join, in days.
_BUCKET_DAYS = 366


def check_contract_overlap(contracts: DataFrame, strict: bool = False) -> DataFrame:
    """Ordered pairs (n, o) of distinct contract rows of one employee that conflict.

    Closed contracts can only conflict when their spans share a day, so they are
    joined on (tax_code, time bucket) after being replicated into the yearly buckets
    they cover; each pair is emitted only in its first shared bucket. Pairs with an
    open contract are joined on tax_code with the rule as the join condition.
    Non-overlapping history therefore never forms pairs between closed contracts.
    """
    c = (contracts.filter(F.col("start_date").isNotNull() & F.col("tax_code").isNotNull())
         .select("tax_code", "start_date", "end_date", F.col(SEQ)))
    def day(col: Column) -> Column:
        return F.floor(F.unix_date(col) / F.lit(_BUCKET_DAYS))

    closed = (c.filter(F.col("end_date").isNotNull())
              .withColumn("_b", F.explode(F.sequence(F.least(day(F.col("start_date")), day(F.col("end_date"))),
                                                     F.greatest(day(F.col("start_date")), day(F.col("end_date")))))))
    opened = c.filter(F.col("end_date").isNull())

    def side(df, p):
        return df.select(*[F.col(x).alias(f"{p}_{x}") for x in df.columns])

    n, o = side(closed, "n"), side(closed, "o")
    first_shared = F.greatest(F.least(day(F.col("n_start_date")), day(F.col("n_end_date"))),
                              F.least(day(F.col("o_start_date")), day(F.col("o_end_date"))))
    cc = (n.join(o, (F.col("n_tax_code") == F.col("o_tax_code")) & (F.col("n__b") == F.col("o__b")))
          .filter((F.col("n__seq") != F.col("o__seq")) & (F.col("n__b") == first_shared)))
    no, oo = side(opened, "n"), side(opened, "o")
    nc, oc = side(c.filter(F.col("end_date").isNotNull()), "n"), side(c.filter(F.col("end_date").isNotNull()), "o")

    def same(a: str, b: str) -> Column:
        return (F.col(f"{a}_tax_code") == F.col(f"{b}_tax_code")) & (F.col(f"{a}__seq") != F.col(f"{b}__seq"))

    with_open = (no.join(oo, same("n", "o")).unionByName(no.join(oc, same("n", "o")))
                 .unionByName(nc.join(oo, same("n", "o"))))
    rule = conflicts("n_start_date", "n_end_date", "o_start_date", "o_end_date", strict)
    cols = [F.col("n_tax_code").alias("tax_code"), F.col("n_start_date").alias("new_start"),
            F.col("n_end_date").alias("new_end"), F.col("o_start_date").alias("old_start"),
            F.col("o_end_date").alias("old_end")]
    cc_cols = [c for c in cc.columns if not c.endswith("__b")]
    return cc.select(*cc_cols).unionByName(with_open).filter(rule).select(*cols)


CONTRACT_OVERLAP_SQL = """
WITH c AS MATERIALIZED (SELECT *, row_number() OVER () AS rid FROM contracts
                        WHERE start_date IS NOT NULL AND tax_code IS NOT NULL)
SELECT n.tax_code, n.start_date AS new_start, n.end_date AS new_end, o.start_date AS old_start, o.end_date AS old_end
FROM c n JOIN c o ON n.tax_code = o.tax_code AND n.rid <> o.rid
WHERE (n.end_date IS NULL AND o.end_date IS NULL)
   OR (n.end_date IS NULL AND o.end_date IS NOT NULL AND o.end_date > n.start_date)
   OR (n.end_date IS NOT NULL AND o.end_date IS NULL AND o.start_date < n.start_date)
   OR (n.end_date IS NOT NULL AND o.end_date IS NOT NULL AND (
        (n.start_date > o.start_date AND n.start_date < o.end_date)
     OR (n.end_date > o.start_date AND n.end_date < o.end_date)
     OR (n.start_date < o.start_date AND n.end_date > o.end_date)))
"""


def _admit_step(strict: bool):
    """Fold step: admit each contract unless it conflicts with an admitted one of its employee."""
    state = {"key": None, "kept": []}

    def step(pdf: pd.DataFrame) -> pd.DataFrame:
        out = []
        for key, s, e, blocked in zip(pdf["tax_code"], pdf["start_date"], pdf["end_date"], pdf["_blocked"]):
            if key != state["key"]:
                state["key"], state["kept"] = key, []
            e = None if e is None or pd.isna(e) else e
            if blocked or any(conflicting(s, e, *old, strict) for old in state["kept"]):
                out.append(False)
            else:
                state["kept"].append((s, e))
                out.append(True)
        res = pdf.drop(columns=["_blocked"])
        res["_admitted"] = out
        return res

    return step


def admit_in_order(rows: DataFrame, blocked: Column | None = None, strict: bool = False) -> DataFrame:
    """Fold contracts per employee in ``_seq`` order; adds boolean ``_admitted``.

    Rows for which ``blocked`` holds are never admitted and block nothing. Rows
    with a null tax code or start date are not admitted.
    """
    blocked = F.lit(False) if blocked is None else F.coalesce(blocked, F.lit(False))
    blocked = blocked | F.col("tax_code").isNull() | F.col("start_date").isNull()
    staged = rows.withColumn("_blocked", blocked)
    schema = T.StructType([f for f in staged.schema.fields if f.name != "_blocked"]
                          + [T.StructField("_admitted", T.BooleanType())])
    return ordered_fold(staged, ["tax_code"], [SEQ], lambda: _admit_step(strict), schema)


def admit_contracts(contracts: DataFrame, strict: bool = False) -> DataFrame:
    """Accept each contract, in arrival order, unless it conflicts with an earlier
    accepted contract of the same employee. Rejected rows block nothing."""
    out = admit_in_order(contracts.select("start_date", "tax_code", "end_date", SEQ), strict=strict)
    return out.select("start_date", "tax_code", "end_date", F.col("_admitted").alias("accepted"))


# ---------------------------------------------------------------- whole-snapshot audit

def check_rows(df: DataFrame, table: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Violations of every rule that a row of ``table`` can break by itself, in one scan."""
    rules = required_rules(table) + type_rules(table) + range_rules(table) + enum_rules(table)
    dates = date_rule(table, as_of)
    if dates is not None:
        rules.append((dates, "dates"))
    if table == "persons":
        rules.append((younger_than("birth_date", as_of, CUSTOMER_MIN_AGE), "age"))
    return _explode_rules(df, table, rules)


def all_violations(db: dict[str, DataFrame], as_of: dt.date = AS_OF) -> DataFrame:
    """Bag union of the violation rows of every snapshot audit.

    Each table is scanned once for all rules on single rows, and once more for each key and reference.
    """
    parts = [check(db[t], t) for t in SNAPSHOT_TABLES for check in (partial(check_rows, as_of=as_of), check_unique)]
    parts += [check_references(db), check_employee_age(db["employees"], db["persons"], as_of).select(*VIOLATION_COLS)]
    return reduce(DataFrame.unionByName, parts)


def audit_snapshot(db: dict[str, DataFrame], violations: DataFrame) -> DataFrame:
    """Per table and rule with a violation: violations and the table's row count."""
    sizes = None
    for t in SNAPSHOT_TABLES:
        one = db[t].agg(F.count(F.lit(1)).alias("table_rows")).select(F.lit(t).alias("table_name"), "table_rows")
        sizes = one if sizes is None else sizes.unionByName(one)
    counts = violations.groupBy("table_name", "rule").agg(F.count(F.lit(1)).alias("violations"))
    # ``sizes`` has one row per snapshot table: a fixed, small broadcast.
    return counts.join(F.broadcast(sizes), "table_name").select("table_name", "rule", "violations", "table_rows")


# ---------------------------------------------------------------- jobs over a snapshot folder

def _over_all(check, tables=SNAPSHOT_TABLES):
    def job(spark: SparkSession, path: str) -> DataFrame:
        out = None
        for t in tables:
            part = check(read_table(spark, path, t, ordered=(check is check_unique)), t)
            out = part if out is None else out.unionByName(part)
        return out
    return job


run_check_required = _over_all(check_required)
run_check_types = _over_all(check_types)
run_check_ranges = _over_all(check_ranges, ("plans", "active_offers", "data_sessions", "topups", "contracts"))
run_check_enums = _over_all(check_enums, ("contracts", "calls", "messages"))
run_check_unique = _over_all(check_unique)


def run_check_references(spark: SparkSession, path: str) -> DataFrame:
    return check_references(load_snapshot(spark, path))


def run_check_person_age(spark: SparkSession, path: str, as_of: dt.date = AS_OF) -> DataFrame:
    return check_person_age(read_table(spark, path, "persons"), as_of)


def run_check_employee_age(spark: SparkSession, path: str, as_of: dt.date = AS_OF) -> DataFrame:
    return check_employee_age(read_table(spark, path, "employees"), read_table(spark, path, "persons"), as_of)


def run_check_contract_dates(spark: SparkSession, path: str) -> DataFrame:
    return check_contract_dates(read_table(spark, path, "contracts"))


def run_check_active_sim_dates(spark: SparkSession, path: str) -> DataFrame:
    return check_active_sim_dates(read_table(spark, path, "active_sims"))


def run_check_inactive_sim_dates(spark: SparkSession, path: str, as_of: dt.date = AS_OF) -> DataFrame:
    return check_inactive_sim_dates(read_table(spark, path, "inactive_sims"), as_of)


def run_check_active_offer_dates(spark: SparkSession, path: str) -> DataFrame:
    return check_active_offer_dates(read_table(spark, path, "active_offers"))


def run_check_inactive_offer_dates(spark: SparkSession, path: str, as_of: dt.date = AS_OF) -> DataFrame:
    return check_inactive_offer_dates(read_table(spark, path, "inactive_offers"), as_of)


def run_check_contract_overlap(spark: SparkSession, path: str, strict: bool = False) -> DataFrame:
    return check_contract_overlap(read_table(spark, path, "contracts", ordered=True), strict)


def run_admit_contracts(spark: SparkSession, path: str) -> DataFrame:
    return admit_contracts(read_table(spark, path, "contracts", ordered=True))


def run_audit_snapshot(spark: SparkSession, path: str, as_of: dt.date = AS_OF, out: str | None = None) -> DataFrame:
    """Count violations per table and rule; every violation row is written to an audit folder."""
    out = out or run_dir(spark, "audit_snapshot")
    db = load_snapshot(spark, path, ordered=True)
    write_parquet(all_violations(db, as_of), f"{out}/violations", partition_by=["table_name"])
    stored = spark.read.parquet(f"{out}/violations")
    return audit_snapshot(db, stored)


# ---------------------------------------------------------------- the same audits in SQL

def _sql_key(table: str) -> str:
    return "concat_ws('|', " + ", ".join(f"coalesce(CAST({c} AS VARCHAR), '')" for c in TABLES[table].key) + ")"


def _sql_rules(tables, rules) -> str:
    parts = []
    for t in tables:
        for c in TABLES[t].columns:
            for cond, label in rules(TABLES[t], c):
                parts.append(f"SELECT '{t}' AS table_name, '{label}' AS rule, {_sql_key(t)} AS row_key FROM {t} WHERE {cond}")
    return "\nUNION ALL\n".join(parts)


def _required_rules(spec, c):
    return [(f"{c.name} IS NULL", f"required:{c.name}")] if c.required or c.name in spec.key else []


def _type_rules(spec, c):
    out = []
    if c.max_len is not None:
        out.append((f"length({c.name}) > {c.max_len}", f"too_long:{c.name}"))
    if c.micros:
        out.append((f"({c.name} < 0 OR {c.name} > {DAY_MICROS})", f"out_of_range:{c.name}"))
    return out


def _range_rules(spec, c):
    return [(f"{c.name} < {c.min_value}", f"range:{c.name}")] if c.min_value is not None else []


def _enum_rules(spec, c):
    if not c.enum:
        return []
    listed = ", ".join(f"'{v}'" for v in c.enum)
    return [(f"{c.name} IS NOT NULL AND {c.name} NOT IN ({listed})", f"enum:{c.name}")]


CHECK_REQUIRED_SQL = _sql_rules(SNAPSHOT_TABLES, _required_rules)
CHECK_TYPES_SQL = _sql_rules(SNAPSHOT_TABLES, _type_rules)
CHECK_RANGES_SQL = _sql_rules(("plans", "active_offers", "data_sessions", "topups", "contracts"), _range_rules)
CHECK_ENUMS_SQL = _sql_rules(("contracts", "calls", "messages"), _enum_rules)

CHECK_REFERENCES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, 'ref:{cc}' AS rule, {_sql_key(t)} AS row_key FROM {t} ch "
    f"WHERE ch.{cc} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {p} pa WHERE pa.{pc} = ch.{cc})"
    for t in SNAPSHOT_TABLES for cc, p, pc in TABLES[t].references)

CHECK_PERSON_AGE_SQL = f"""
SELECT 'persons' AS table_name, 'age' AS rule, {_sql_key('persons')} AS row_key,
       CAST(DATE '2025-02-01' - birth_date AS INTEGER) AS days_lived
FROM persons WHERE (DATE '2025-02-01' - birth_date) * 4 < 1461 * 12
"""

CHECK_EMPLOYEE_AGE_SQL = f"""
SELECT 'employees' AS table_name, 'age' AS rule, {_sql_key('employees')} AS row_key, employee_id
FROM employees e WHERE EXISTS (SELECT 1 FROM persons p WHERE p.tax_code = e.tax_code
                               AND (DATE '2025-02-01' - p.birth_date) * 4 < 1461 * 18)
"""

CHECK_CONTRACT_DATES_SQL = f"""
SELECT 'contracts' AS table_name, 'dates' AS rule, {_sql_key('contracts')} AS row_key, start_date, end_date
FROM contracts WHERE end_date IS NOT NULL AND start_date > end_date
"""

CHECK_ACTIVE_SIM_DATES_SQL = f"""
SELECT 'active_sims' AS table_name, 'dates' AS rule, {_sql_key('active_sims')} AS row_key, activated_on, expires_on
FROM active_sims WHERE activated_on > expires_on
"""

CHECK_INACTIVE_SIM_DATES_SQL = f"""
SELECT 'inactive_sims' AS table_name, 'dates' AS rule, {_sql_key('inactive_sims')} AS row_key, activated_on,
       deactivated_on
FROM inactive_sims WHERE deactivated_on < activated_on OR deactivated_on > DATE '2025-02-01'
"""

CHECK_ACTIVE_OFFER_DATES_SQL = f"""
SELECT 'active_offers' AS table_name, 'dates' AS rule, {_sql_key('active_offers')} AS row_key, activated_on,
       expires_on
FROM active_offers WHERE activated_on > expires_on
"""

CHECK_INACTIVE_OFFER_DATES_SQL = f"""
SELECT 'inactive_offers' AS table_name, 'dates' AS rule, {_sql_key('inactive_offers')} AS row_key, activated_on,
       deactivated_on
FROM inactive_offers WHERE deactivated_on < activated_on OR deactivated_on > DATE '2025-02-01'
"""
