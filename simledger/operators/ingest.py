"""Validated ingest: raw rows in, accepted tables and quarantined rows out.

Every job labels each input row with the first rule it breaks (``reason``, null when
accepted). Row-local rules are column expressions; references are anti-joins
against the parent tables; keys follow the first-come rule in arrival order
(``_seq``). The labelled rows are checkpointed once, then the accepted rows are
written as the table and the rejects, with their reason, to a quarantine folder.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from simledger.catalog import (AS_OF, CALL_STATUSES, CUSTOMER_MIN_AGE, DAY_MICROS, EMPLOYEE_MIN_AGE,
                               MESSAGE_STATUSES, DEGREE_LEVELS, ROLES, SNAPSHOT_TABLES, TABLES, USAGE_FEEDS)
from simledger.functions.columns import conflicting, first_reason, too_long, younger_than
from simledger.functions.first_come import accept_first_come, earliest_per_key
from simledger.functions.fold import ordered_fold
from simledger.sources.tables import SEQ, read_table, stored as stored_rows, table_path, write_parquet
from simledger.session import run_dir

FEED_KIND = {"topups": "topup", "calls": "call", "messages": "message", "data_sessions": "data"}


def _any_null(cols) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def _any(conds) -> Column:
    out = F.lit(False)
    for c in conds:
        out = out | F.coalesce(c, F.lit(False))
    return out


def _has_parent(df: DataFrame, col: str, parent: DataFrame, parent_col: str, flag: str) -> DataFrame:
    keys = parent.select(F.col(parent_col).alias(col)).filter(F.col(col).isNotNull()).distinct()
    return df.join(keys.withColumn(flag, F.lit(True)), col, "left").fillna(False, subset=[flag])


def _label(df: DataFrame, pre: Column, keys: list[list[str]]) -> DataFrame:
    """Apply row rules ``pre`` (a reason or null), then first-come keys ('duplicate')."""
    staged = df.withColumn("_pre", pre)
    out = accept_first_come(staged, F.col("_pre").isNull(), keys)
    reason = F.when(F.col("_pre").isNotNull(), F.col("_pre")).when(~F.col("_accepted"), F.lit("duplicate"))
    return out.withColumn("reason", reason).drop("_pre", "_accepted")


def publish_split(labelled: DataFrame, out: str, table: str, columns: list[str]) -> DataFrame:
    """Checkpoint the labelled rows, write accepted rows as ``table`` and rejects to
    ``quarantine/table``; return the labelled rows."""
    labelled = labelled.checkpoint()
    write_parquet(labelled.filter(F.col("reason").isNull()).select(*columns), f"{out}/{table}")
    write_parquet(labelled.filter(F.col("reason").isNotNull()).select(*columns, "reason"), f"{out}/quarantine/{table}")
    return labelled


# ---------------------------------------------------------------- persons, staff, plans

def ingest_persons(persons: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    pre = first_reason(
        (_any_null(TABLES["persons"].names), "missing"),
        (_any([too_long("tax_code", 16), too_long("first_name", 25), too_long("last_name", 25),
               too_long("address", 100)]), "too_long"),
        (younger_than("birth_date", as_of, CUSTOMER_MIN_AGE), "too_young"))
    return _label(persons, pre, [["tax_code"]])


def ingest_employees(employees: DataFrame, persons: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    # The first persons row of a tax code is the registered person.
    born = persons.filter(F.col("tax_code").isNotNull()).groupBy("tax_code").agg(
        F.min_by("birth_date", SEQ).alias("_birth"), F.lit(True).alias("_person"))
    df = employees.join(born, "tax_code", "left")
    pre = first_reason(
        (_any_null(["employee_id", "tax_code"]), "missing"),
        (too_long("tax_code", 16), "too_long"),
        (F.col("_person").isNull(), "no_person"),
        (younger_than("_birth", as_of, EMPLOYEE_MIN_AGE), "too_young"))
    return _label(df, pre, [["employee_id"], ["tax_code"]]).drop("_birth", "_person")


def ingest_plans(plans: DataFrame) -> DataFrame:
    quotas = ["minute_quota", "message_quota", "data_quota", "price"]
    pre = first_reason(
        (_any_null(["plan_name", "price"]), "missing"),
        (too_long("plan_name", 10), "too_long"),
        (_any([F.col(q) < 0 for q in quotas]), "bad_value"))
    return _label(plans, pre, [["plan_name"]])


def ingest_degrees(degrees: DataFrame, employees: DataFrame) -> DataFrame:
    """Only university degrees have a faculty, and an empty one counts as given."""
    df = _has_parent(degrees, "tax_code", employees, "tax_code", "_employee")
    pre = first_reason(
        (_any_null(["degree_id", "institute", "level", "tax_code"]), "missing"),
        (_any([too_long("institute", 40), too_long("faculty", 40), too_long("tax_code", 16)]), "too_long"),
        (~F.col("level").isin(*DEGREE_LEVELS), "bad_level"),
        ((F.col("level") == "diploma") & F.col("faculty").isNotNull(), "bad_faculty"),
        (~F.col("_employee"), "no_employee"))
    return _label(df, pre, [["degree_id"]]).drop("_employee")


def ingest_accounts(accounts: DataFrame) -> DataFrame:
    pre = first_reason(
        (_any_null(TABLES["accounts"].names), "missing"),
        (_any([too_long("iban", 27), too_long("account_number", 30), too_long("bank", 40)]), "too_long"))
    return _label(accounts, pre, [["iban"], ["account_number"]])


def ingest_account_holders(holders: DataFrame, accounts: DataFrame, persons: DataFrame) -> DataFrame:
    """``accounts`` are the accepted ones."""
    df = _has_parent(holders, "iban", accounts, "iban", "_account")
    df = _has_parent(df, "tax_code", persons, "tax_code", "_person")
    pre = first_reason(
        (_any_null(TABLES["account_holders"].names), "missing"),
        (_any([too_long("iban", 27), too_long("tax_code", 16), too_long("city", 20)]), "too_long"),
        (~F.col("_account"), "no_account"),
        (~F.col("_person"), "no_person"))
    return _label(df, pre, [["iban", "tax_code"]]).drop("_account", "_person")


def _contract_rules(*more: tuple[Column, str]) -> Column:
    return first_reason(
        (_any_null(["start_date", "tax_code", "salary", "site_code"]), "missing"),
        (_any([F.col("salary") < 800, F.col("role").isNotNull() & ~F.col("role").isin(*ROLES)]), "bad_value"),
        (F.col("end_date").isNotNull() & (F.col("end_date") < F.col("start_date")), "bad_dates"),
        (~F.col("_employee"), "no_employee"), *more)


def _contract_step():
    """Fold per employee: 'duplicate' if an admitted contract has the same start,
    'overlap' if it conflicts with one, else admitted. Stored contracts are admitted already."""
    state = {"key": None, "kept": []}

    def step(pdf: pd.DataFrame) -> pd.DataFrame:
        reasons = []
        for key, start, end, pre, held in zip(pdf["tax_code"], pdf["start_date"], pdf["end_date"], pdf["_pre"], pdf["_stored"]):
            if key != state["key"]:
                state.update(key=key, kept=[])
            end = None if pd.isna(end) else end
            if not held and pre is None:
                if any(start == old for old, _ in state["kept"]):
                    pre = "duplicate"
                elif any(conflicting(start, end, *old) for old in state["kept"]):
                    pre = "overlap"
            if held or pre is None:
                state["kept"].append((start, end))
            reasons.append(pre)
        return pdf.assign(reason=reasons)[~pdf["_stored"].astype(bool)].drop(columns=["_pre", "_stored"])

    return step


def ingest_contracts(contracts: DataFrame, employees: DataFrame, stored: DataFrame | None = None, sites: DataFrame | None = None) -> DataFrame:
    """Contracts in arrival order: value rules, then duplicates and overlaps against
    the employee's ``stored`` and earlier admitted contracts (a per-employee ordered fold).

    Stored contracts hold whatever rule they may break by now, and in any order. With ``sites``
    a contract also needs its site there.
    """
    df, more = _has_parent(contracts, "tax_code", employees, "tax_code", "_employee"), []
    if sites is not None:
        df = _has_parent(df, "site_code", sites, "site_code", "_site")
        more.append((~F.col("_site"), "no_site"))
    staged = df.withColumn("_pre", _contract_rules(*more)).withColumn("_stored", F.lit(False)).drop("_employee", "_site")
    schema = T.StructType([f for f in staged.schema.fields if f.name not in ("_pre", "_stored")]
                          + [T.StructField("reason", T.StringType())])
    if stored is not None:
        held = stored.where("start_date is not null").join(contracts.select("tax_code"), "tax_code", "left_semi")
        staged = held.select("tax_code", "start_date", "end_date", F.lit(True).alias("_stored")).unionByName(staged, allowMissingColumns=True)
    return ordered_fold(staged.withColumn("_new", ~F.col("_stored")), ["tax_code"], ["_new", SEQ], _contract_step,
                        T.StructType([*schema.fields, T.StructField("_new", T.BooleanType())])).select(*schema.names)


# ---------------------------------------------------------------- SIMs and offers

def ingest_sims(sims: DataFrame, persons: DataFrame) -> DataFrame:
    df = _has_parent(sims, "tax_code", persons, "tax_code", "_owner")
    pre = first_reason(
        (_any_null(TABLES["active_sims"].names), "missing"),
        (_any([too_long("sim_code", 20), too_long("phone", 10), too_long("tax_code", 16)]), "too_long"),
        (F.col("activated_on") > F.col("expires_on"), "bad_dates"),
        (~F.col("_owner"), "no_owner"))
    return _label(df, pre, [["sim_code"], ["phone"]]).drop("_owner")


def ingest_offers(offers: DataFrame, plans: DataFrame, active_sims: DataFrame) -> DataFrame:
    df = _has_parent(offers, "plan_name", plans, "plan_name", "_plan")
    df = _has_parent(df, "sim_code", active_sims, "sim_code", "_sim")
    allowances = ["minutes_left", "messages_left", "data_left"]
    pre = first_reason(
        (_any_null(["plan_name", "sim_code", "activated_on", "expires_on", "renews_on"]), "missing"),
        (_any([F.col(a) < 0 for a in allowances] + [too_long("plan_name", 10), too_long("sim_code", 20)]),
         "bad_value"),
        (F.col("activated_on") > F.col("expires_on"), "bad_dates"),
        (~F.col("_plan"), "no_plan"),
        (~F.col("_sim"), "no_sim"))
    return _label(df, pre, [["plan_name", "sim_code"]]).drop("_plan", "_sim")


def _archive_dates_bad(as_of: dt.date) -> Column:
    return (F.col("deactivated_on") < F.col("activated_on")) | (F.col("deactivated_on") > F.lit(as_of))


def ingest_archived_sims(inactive_sims: DataFrame, persons: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    df = _has_parent(inactive_sims, "tax_code", persons, "tax_code", "_owner")
    pre = first_reason(
        (_any_null(TABLES["inactive_sims"].names), "missing"),
        (_archive_dates_bad(as_of), "bad_dates"),
        (~F.col("_owner"), "no_owner"))
    return _label(df, pre, [["sim_code"]]).drop("_owner")


def ingest_archived_offers(inactive_offers: DataFrame, plans: DataFrame, active_sims: DataFrame,
                           as_of: dt.date = AS_OF) -> DataFrame:
    df = _has_parent(inactive_offers, "plan_name", plans, "plan_name", "_plan")
    df = _has_parent(df, "sim_code", active_sims, "sim_code", "_sim")
    pre = first_reason(
        (_any_null(TABLES["inactive_offers"].names), "missing"),
        (_archive_dates_bad(as_of), "bad_dates"),
        (~F.col("_plan"), "no_plan"),
        (~F.col("_sim"), "no_sim"))
    return _label(df, pre, [["plan_name", "sim_code", "activated_on"]]).drop("_plan", "_sim")


# ---------------------------------------------------------------- usage feeds

def feed_rules(feed: str) -> list[tuple[Column, str]]:
    """Row rules of a usage feed, in order, after the repeated-key rule."""
    spec = TABLES[feed]
    required = [c.name for c in spec.columns if c.required]
    lengths = [too_long(c, n) for c, n in (("phone", 10), ("peer_phone", 10), ("iban", 27)) if c in spec.names]
    ranges = [(F.col(c.name) < 0) | (F.col(c.name) > DAY_MICROS) for c in spec.columns if c.micros]
    if feed == "topups":
        ranges.append(F.col("amount") < 5)
    if feed == "data_sessions":
        ranges.append(F.col("data_used") < 0)
    rules = [(_any_null(required), "missing"), (_any(lengths), "too_long"), (_any(ranges), "out_of_range")]
    if feed == "calls":
        rules.append((~F.col("status").isin(*CALL_STATUSES), "bad_status"))
    if feed == "messages":
        rules.append((~F.col("status").isin(*MESSAGE_STATUSES), "bad_status"))
    return rules


def validate_feed(feed_df: DataFrame, feed: str, active_sims: DataFrame, accounts: DataFrame | None = None) -> DataFrame:
    """Label each feed row: 'duplicate' for a later copy of a key (the earliest copy is
    kept whatever its own state), then row rules, then 'no_sim', and with ``accounts``, for
    feeds that name one, 'no_account'."""
    key = list(TABLES[feed].key)
    df = earliest_per_key(feed_df, key)
    df = _has_parent(df, "phone", active_sims, "phone", "_sim")
    dup = ~F.col("_first") & F.expr(" AND ".join(f"`{c}` IS NOT NULL" for c in key))
    rules = [(dup, "duplicate"), *feed_rules(feed), (~F.col("_sim"), "no_sim")]
    if accounts is not None and "iban" in feed_df.columns:
        df = _has_parent(df, "iban", accounts, "iban", "_account")
        rules.append((~F.col("_account"), "no_account"))
    return df.withColumn("reason", first_reason(*rules)).drop("_first", "_sim", "_account")


def ingest_usage_feeds(feeds: dict[str, DataFrame], active_sims: DataFrame) -> dict[str, DataFrame]:
    return {f: validate_feed(feeds[f], f, active_sims) for f in USAGE_FEEDS}


# ---------------------------------------------------------------- defaults and serial ids

#: Noon, in microseconds of the day: the time of events that come without one.
NOON = 43_200_000_000


def apply_defaults(rows: DataFrame, table: str, as_of: dt.date = AS_OF, as_of_time: int = NOON) -> DataFrame:
    """Give every omitted column of ``table`` its declared default (null if none).

    A column present in ``rows`` keeps its values, nulls included.
    """
    spec = TABLES[table]
    cols = []
    for c in spec.columns:
        if c.name in rows.columns:
            cols.append(F.col(c.name).cast(c.dtype).alias(c.name))
            continue
        kind, value = spec.defaults.get(c.name, (None, None))
        if kind == "as_of":
            v = F.date_add(F.lit(as_of), value)
        elif kind == "time":
            v = F.lit(as_of_time)
        elif kind == "money":
            v = F.lit(value)
        elif kind in ("int", "text"):
            v = F.lit(value)
        else:
            v = F.lit(None)
        cols.append(v.cast(c.dtype).alias(c.name))
    extra = [c for c in rows.columns if c not in spec.names]
    return rows.select(*cols, *extra)


def fill_defaults(batches: dict[str, DataFrame], out: str, as_of: dt.date = AS_OF, as_of_time: int = NOON) -> DataFrame:
    """Complete batches of new rows, keyed by table name, that lack optional columns.

    The completed rows are written under ``out`` as their tables. Returns, for every column
    that was filled, how many rows hold each value.
    """
    result = None
    for table, rows in batches.items():
        filled = [c for c in TABLES[table].defaults if c not in rows.columns]
        write_parquet(apply_defaults(rows, table, as_of, as_of_time).select(*TABLES[table].names), table_path(out, table))
        cells = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in filled))
        if filled:
            part = (read_table(rows.sparkSession, out, table).select(F.inline(cells)).groupBy("column_name", "value")
                    .agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(table).alias("table_name"), "column_name", "value", "row_count"))
            result = part if result is None else result.unionByName(part)
    return result


def number_in_order(df: DataFrame, order: str, start: Column | int = 0, name: str = "_n") -> DataFrame:
    """Consecutive numbers start+1, start+2, ... following ``order``, computed in parallel.

    Rows are range-partitioned on ``order`` and sorted within partitions; each
    partition counts its rows, a prefix sum over the (few) partition counts gives
    each partition its offset, and each row gets offset + its local position.
    """
    from pyspark import TaskContext

    spark = df.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, order).sortWithinPartitions(order).checkpoint()
    counts = ranged.groupBy(F.spark_partition_id().alias("_pid")).agg(F.count(F.lit(1)).alias("_c"))
    # One row per partition: a bounded broadcast.
    w = Window.orderBy("_pid")
    offsets = counts.select("_pid", (F.sum("_c").over(w) - F.col("_c")).alias("_offset"))
    schema = T.StructType(ranged.schema.fields + [T.StructField("_pid", T.IntegerType()),
                                                  T.StructField("_local", T.LongType())])

    def local(batches):
        pid = TaskContext.get().partitionId()
        i = 0
        for pdf in batches:
            pdf = pdf.copy()
            pdf["_pid"] = pid
            pdf["_local"] = range(i + 1, i + 1 + len(pdf))
            i += len(pdf)
            yield pdf

    base = start if isinstance(start, Column) else F.lit(start)
    return (ranged.mapInPandas(local, schema).join(F.broadcast(offsets), "_pid")
            .withColumn(name, (base + F.col("_offset") + F.col("_local")).cast("long"))
            .drop("_pid", "_local", "_offset"))


def assign_serial_ids(hires: DataFrame, existing: DataFrame, column: str = "employee_id",
                      order: str = SEQ) -> DataFrame:
    """Give ``hires`` ids above the largest existing id, consecutive in ``order``."""
    top = existing.select(F.coalesce(F.max(column), F.lit(0)).cast("long")).scalar()
    return number_in_order(hires, order, start=top, name=column)


def new_hires(persons: DataFrame, employees: DataFrame) -> DataFrame:
    """Persons not yet employed, one per tax code, ordered by first appearance."""
    return (persons.filter(F.col("tax_code").isNotNull())
            .join(employees.select("tax_code"), "tax_code", "left_anti")
            .groupBy("tax_code").agg(F.min(SEQ).alias(SEQ)))


# ---------------------------------------------------------------- jobs over a snapshot folder

def _cols(table: str) -> list[str]:
    return TABLES[table].names


def run_ingest_persons(spark: SparkSession, path: str, as_of: dt.date = AS_OF, out: str | None = None) -> DataFrame:
    out = out or run_dir(spark, "ingest_persons")
    res = publish_split(ingest_persons(read_table(spark, path, "persons", ordered=True), as_of), out, "persons",
                        _cols("persons"))
    return res.select(*_cols("persons"), "reason")


def run_ingest_employees(spark: SparkSession, path: str, as_of: dt.date = AS_OF, out: str | None = None) -> DataFrame:
    out = out or run_dir(spark, "ingest_employees")
    lab = ingest_employees(read_table(spark, path, "employees", ordered=True),
                           read_table(spark, path, "persons", ordered=True), as_of)
    return publish_split(lab, out, "employees", _cols("employees")).select("employee_id", "tax_code", "reason")


def run_ingest_plans(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    out = out or run_dir(spark, "ingest_plans")
    lab = ingest_plans(read_table(spark, path, "plans", ordered=True))
    return publish_split(lab, out, "plans", _cols("plans")).select(*_cols("plans"), "reason")


def run_ingest_degrees(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    lab = ingest_degrees(read_table(spark, path, "degrees", ordered=True), read_table(spark, path, "employees"))
    lab = publish_split(lab, out or run_dir(spark, "ingest_degrees"), "degrees", _cols("degrees"))
    return lab.select(*_cols("degrees"), "reason")


def run_ingest_accounts(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Accounts first, then the holders of the accepted ones; columns that a table lacks are null."""
    out = out or run_dir(spark, "ingest_accounts")
    accounts = publish_split(ingest_accounts(read_table(spark, path, "accounts", ordered=True)), out, "accounts", _cols("accounts"))
    holders = ingest_account_holders(read_table(spark, path, "account_holders", ordered=True),
                                     accounts.filter(F.col("reason").isNull()), read_table(spark, path, "persons"))
    holders = publish_split(holders, out, "account_holders", _cols("account_holders"))
    both = (accounts.select(F.lit("accounts").alias("table_name"), *_cols("accounts"), "reason")
            .unionByName(holders.select(F.lit("account_holders").alias("table_name"), *_cols("account_holders"), "reason"),
                         allowMissingColumns=True))
    return both.select("table_name", "iban", "account_number", "bank", "tax_code", "city", "reason")


def run_ingest_contracts(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    out = out or run_dir(spark, "ingest_contracts")
    lab = ingest_contracts(read_table(spark, path, "contracts", ordered=True), read_table(spark, path, "employees"))
    return publish_split(lab, out, "contracts", _cols("contracts")).select(*_cols("contracts"), "reason")


def run_ingest_sims(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    out = out or run_dir(spark, "ingest_sims")
    lab = ingest_sims(read_table(spark, path, "active_sims", ordered=True), read_table(spark, path, "persons"))
    return publish_split(lab, out, "active_sims", _cols("active_sims")).select(*_cols("active_sims"), "reason")


def run_ingest_offers(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    out = out or run_dir(spark, "ingest_offers")
    lab = ingest_offers(read_table(spark, path, "active_offers", ordered=True), read_table(spark, path, "plans"),
                        read_table(spark, path, "active_sims"))
    return publish_split(lab, out, "active_offers", _cols("active_offers")).select(*_cols("active_offers"), "reason")


def run_ingest_archives(spark: SparkSession, path: str, as_of: dt.date = AS_OF, out: str | None = None) -> DataFrame:
    out = out or run_dir(spark, "ingest_archives")
    sims = ingest_archived_sims(read_table(spark, path, "inactive_sims", ordered=True),
                                read_table(spark, path, "persons"), as_of)
    offers = ingest_archived_offers(read_table(spark, path, "inactive_offers", ordered=True),
                                    read_table(spark, path, "plans"), read_table(spark, path, "active_sims"), as_of)
    sims = publish_split(sims, out, "inactive_sims", _cols("inactive_sims"))
    offers = publish_split(offers, out, "inactive_offers", _cols("inactive_offers"))
    cols = ["table_name", "sim_code", "plan_name", "activated_on", "deactivated_on", "reason"]
    return (sims.select(F.lit("inactive_sims").alias("table_name"), "sim_code",
                        F.lit(None).cast("string").alias("plan_name"), "activated_on", "deactivated_on", "reason")
            .unionByName(offers.select(F.lit("inactive_offers").alias("table_name"), *cols[1:])))


def run_ingest_usage_feeds(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Validate the four feeds; clean rows are written per feed partitioned by event date."""
    out = out or run_dir(spark, "ingest_usage_feeds")
    sims = read_table(spark, path, "active_sims")
    result = None
    for feed in USAGE_FEEDS:
        lab = validate_feed(read_table(spark, path, feed, ordered=True), feed, sims).checkpoint()
        write_parquet(lab.filter(F.col("reason").isNull()).select(*_cols(feed)), f"{out}/{feed}",
                      partition_by=["event_date"], cluster=True)
        write_parquet(lab.filter(F.col("reason").isNotNull()).select(*_cols(feed), "reason"),
                      f"{out}/quarantine/{feed}")
        part = lab.select(F.lit(FEED_KIND[feed]).alias("kind"), "phone", "event_date", "time_us", "reason")
        result = part if result is None else result.unionByName(part)
    return result


# ---------------------------------------------------------------- generic validated append

# Tables with more than one unique key; the others have their declared key.
UNIQUE_KEYS = {"employees": [["employee_id"], ["tax_code"]], "active_sims": [["sim_code"], ["phone"]],
               "accounts": [["iban"], ["account_number"]]}


def _with_seq(df: DataFrame) -> DataFrame:
    return df if SEQ in df.columns else df.withColumn(SEQ, F.lit(0).cast("long"))


def _rules_of(table: str, rows: DataFrame, store: dict[str, DataFrame], as_of: dt.date) -> DataFrame:
    """``rows`` labelled by the table's ingest rules, with ``store`` as its parents."""
    def parent(name: str) -> DataFrame:
        return _with_seq(store[name] if name in store else rows.sparkSession.createDataFrame([], TABLES[name].schema))

    rules = {
        "persons": lambda: ingest_persons(rows, as_of),
        "employees": lambda: ingest_employees(rows, parent("persons"), as_of),
        "contracts": lambda: ingest_contracts(rows, parent("employees")),
        "degrees": lambda: ingest_degrees(rows, parent("employees")),
        "accounts": lambda: ingest_accounts(rows),
        "account_holders": lambda: ingest_account_holders(rows, parent("accounts"), parent("persons")),
        "plans": lambda: ingest_plans(rows),
        "active_sims": lambda: ingest_sims(rows, parent("persons")),
        "inactive_sims": lambda: ingest_archived_sims(rows, parent("persons"), as_of),
        "active_offers": lambda: ingest_offers(rows, parent("plans"), parent("active_sims")),
        "inactive_offers": lambda: ingest_archived_offers(rows, parent("plans"), parent("active_sims"), as_of),
        **{feed: lambda: validate_feed(rows, table, parent("active_sims")) for feed in USAGE_FEEDS},
    }
    if table not in rules:
        raise ValueError(f"no validated append for {table}")
    return rules[table]()


def validate_rows(store: dict[str, DataFrame], table: str, rows: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Label new ``rows`` of ``table`` by every rule of the table, its references into
    ``store``, and its keys.

    A key that a stored row has is taken, whatever state that row or its parent is in by
    now: the new row is a 'duplicate' (unless it breaks a rule of its own) and blocks no
    other new row. New contracts are also held against the employee's stored contracts.
    """
    batch = _with_seq(apply_defaults(rows, table, as_of)).select(*TABLES[table].names, SEQ)
    stored = store.get(table)
    if stored is None:
        return _rules_of(table, batch, store, as_of)
    if table == "contracts":
        employees = store["employees"] if "employees" in store else batch.sparkSession.createDataFrame([], TABLES["employees"].schema)
        return ingest_contracts(batch, employees, stored)
    taken = batch.withColumn("_taken", F.lit(False))
    for i, key in enumerate(UNIQUE_KEYS.get(table, [list(TABLES[table].key)])):
        held = stored.select(*key).distinct().withColumn(f"_held{i}", F.lit(True))
        taken = (taken.join(held, key, "left").withColumn("_taken", F.col("_taken") | F.coalesce(F.col(f"_held{i}"), F.lit(False)))
                 .drop(f"_held{i}"))
    taken = stored_rows(taken, "held-against-keys")
    fresh = taken.filter(~F.col("_taken"))
    free = _rules_of(table, fresh, store, as_of).drop("_taken")
    refused = _rules_of(table, taken.filter("_taken"), store, as_of).drop("_taken").withColumn("reason", F.coalesce("reason", F.lit("duplicate")))
    return free.unionByName(refused)


def append_validated(store: dict[str, DataFrame], table: str, rows: DataFrame,
                     as_of: dt.date = AS_OF) -> tuple[DataFrame, DataFrame]:
    """Validated append: returns (the table with the accepted rows appended, rejects).

    Appended rows are numbered on from the stored ones, so the stored order stays.
    """
    labelled = stored_rows(validate_rows(store, table, rows, as_of), f"labelled-{table}")
    accepted = labelled.filter(F.col("reason").isNull()).select(*TABLES[table].names, SEQ)
    rejects = labelled.filter(F.col("reason").isNotNull())
    if table not in store:
        return accepted, rejects
    stored = _with_seq(store[table]).select(*TABLES[table].names, SEQ)
    last = stored.agg(F.coalesce(F.max(SEQ), F.lit(-1))).first()[0]
    low = accepted.agg(F.coalesce(F.min(SEQ), F.lit(0))).first()[0]
    return stored.unionByName(accepted.withColumn(SEQ, F.col(SEQ) - low + last + 1)), rejects


def run_append_validated(spark: SparkSession, path: str, as_of: dt.date = AS_OF, out: str | None = None) -> DataFrame:
    """Bulk-load a snapshot into an empty store, table by table, parents first, each
    through the validated append. Returns rows per table and reason (null = accepted)."""
    out = out or run_dir(spark, "append_validated")
    store: dict[str, DataFrame] = {}
    summary = None
    for t in SNAPSHOT_TABLES:
        rows = read_table(spark, path, t, ordered=True)
        new_table, rejects = append_validated(store, t, rows, as_of)
        write_parquet(new_table.drop(SEQ), table_path(out, t))
        write_parquet(rejects, f"{out}/quarantine/{t}")
        store[t] = read_table(spark, out, t, ordered=True)
        acc = store[t].agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(t).alias("table_name"), F.lit(None).cast("string").alias("reason"), "rows")
        rej = spark.read.parquet(f"{out}/quarantine/{t}").groupBy("reason").agg(F.count(F.lit(1)).alias("rows")) \
            .select(F.lit(t).alias("table_name"), "reason", "rows")
        part = acc.unionByName(rej)
        summary = part if summary is None else summary.unionByName(part)
    return summary


# ---------------------------------------------------------------- loading a snapshot

def load_tables(db: dict[str, DataFrame]) -> DataFrame:
    """Row and null-cell counts per table, each counted in one scan."""
    out = None
    for t, df in db.items():
        nulls = sum((F.col(c).isNull().cast("long") for c in TABLES[t].names), F.lit(0).cast("long"))
        part = df.agg(F.count(F.lit(1)).alias("row_count"), F.coalesce(F.sum(nulls), F.lit(0)).alias("null_cells")) \
            .select(F.lit(t).alias("table_name"), "row_count", "null_cells")
        out = part if out is None else out.unionByName(part)
    return out


def run_load_tables(spark: SparkSession, path: str) -> DataFrame:
    """Read the twelve snapshot tables with their declared schemas, register each as a
    view of its name, and report their sizes."""
    from simledger.sources.tables import load_snapshot, publish

    db = load_snapshot(spark, path)
    publish(db)
    return load_tables(db)


LOAD_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count, "
    + " + ".join(f"(count(*) - count({c}))" for c in TABLES[t].names) + f" AS null_cells FROM {t}"
    for t in SNAPSHOT_TABLES)
