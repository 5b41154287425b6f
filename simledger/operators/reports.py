"""Views and reports over a snapshot.

Every report is a declarative DataFrame plan: facts are aggregated per phone or
per SIM before they meet a dimension (map-side partial aggregation, one shuffle on
the grouping key), "longest" and "top" questions are an aggregate joined back
rather than a window over a possibly hot key, and Spark picks the join strategy
from table sizes (no unchecked broadcast hints).

Each ``*_SQL`` constant states the same result in portable SQL over the tables
registered as views under their own names; the tests compare the two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simledger.catalog import AS_OF, REPORT_YEAR
from simledger.functions.columns import to_cents
from simledger.operators.ingest import ingest_contracts, validate_feed
from simledger.sources.tables import SEQ, read_table, write_parquet
from simledger.session import run_dir

PERSON_COLS = ["tax_code", "first_name", "last_name", "address", "birth_date"]
STAFF_COLS = PERSON_COLS + ["employee_id", "start_date", "role", "salary", "end_date", "site_code"]
PLAN_COLS = ["plan_name", "minute_quota", "message_quota", "data_quota", "price"]


def _year_range(year: int):
    return dt.date(year, 1, 1), dt.date(year + 1, 1, 1)


def _in_year(col: str, year: int):
    lo, hi = _year_range(year)
    # A literal range rather than year(col): it reaches the Parquet scan as a pushed filter.
    return (F.col(col) >= F.lit(lo)) & (F.col(col) < F.lit(hi))


# ---------------------------------------------------------------- views

def current_staff(contracts: DataFrame, employees: DataFrame, persons: DataFrame) -> DataFrame:
    """Person, employee id and contract for each contract with no end date."""
    open_contracts = contracts.filter(F.col("end_date").isNull()).select(
        "tax_code", "start_date", "role", "salary", "end_date", "site_code")
    return (open_contracts
            .join(employees.select("tax_code", "employee_id"), "tax_code")
            .join(persons.select(*PERSON_COLS), "tax_code")
            .select(*STAFF_COLS))


CURRENT_STAFF_SQL = """
SELECT p.tax_code, p.first_name, p.last_name, p.address, p.birth_date, e.employee_id,
       c.start_date, c.role, c.salary, c.end_date, c.site_code
FROM contracts c JOIN employees e ON e.tax_code = c.tax_code JOIN persons p ON p.tax_code = c.tax_code
WHERE c.end_date IS NULL
"""


def usage_log(calls: DataFrame, messages: DataFrame) -> DataFrame:
    """Calls and messages of every status in one log, tagged 'C' or 'M'."""
    cols = ["phone", "peer_phone", "event_date", "time_us", "cost"]
    return (messages.select(*cols, F.lit("M").alias("kind"))
            .unionByName(calls.select(*cols, F.lit("C").alias("kind"))))


USAGE_LOG_SQL = """
SELECT phone, peer_phone, event_date, time_us, cost, 'M' AS kind FROM messages
UNION ALL
SELECT phone, peer_phone, event_date, time_us, cost, 'C' AS kind FROM calls
"""


def ledger(calls: DataFrame, messages: DataFrame, topups: DataFrame) -> DataFrame:
    """Money movements: usage costs negated, top-ups as they are. Zero amounts kept."""
    amount = "decimal(7,2)"
    usage = usage_log(calls, messages).select(
        "phone", "event_date", "time_us", (-F.col("cost").cast(amount)).alias("amount"), "kind")
    ups = topups.select("phone", "event_date", "time_us", F.col("amount").cast(amount).alias("amount"),
                        F.lit("R").alias("kind"))
    return usage.unionByName(ups)


LEDGER_SQL = """
SELECT phone, event_date, time_us, CAST(-cost AS DECIMAL(7,2)) AS amount, 'C' AS kind FROM calls
UNION ALL
SELECT phone, event_date, time_us, CAST(-cost AS DECIMAL(7,2)) AS amount, 'M' AS kind FROM messages
UNION ALL
SELECT phone, event_date, time_us, CAST(amount AS DECIMAL(7,2)) AS amount, 'R' AS kind FROM topups
"""


def graduates(degrees: DataFrame) -> DataFrame:
    """One tax code per degree that names a faculty, whatever its level."""
    return degrees.filter(F.col("faculty").isNotNull()).select("tax_code")


# ---------------------------------------------------------------- reports

def graduate_staff_directory(staff: DataFrame, degrees: DataFrame, accounts: DataFrame,
                             account_holders: DataFrame, active_sims: DataFrame) -> DataFrame:
    """Current staff x faculty degree x held account x owned active SIM."""
    degs = degrees.filter(F.col("faculty").isNotNull()).select("tax_code", "level", "institute", "faculty")
    # An account counts once per holder however many holder rows repeat it.
    held = (account_holders.select("iban", "tax_code").distinct()
            .join(accounts.select("iban"), "iban"))
    sims = active_sims.select(F.col("tax_code"), "phone")
    return (staff.select("tax_code", "salary", "role")
            .join(degs, "tax_code").join(held, "tax_code").join(sims, "tax_code")
            .select("tax_code", "salary", "role", "level", "institute", "faculty", "iban", "phone"))


def plan_activation_counts(plans: DataFrame, active_offers: DataFrame, inactive_offers: DataFrame) -> DataFrame:
    """Per plan, activations over current and archived offers (repeats counted)."""
    counts = (active_offers.select("plan_name").unionByName(inactive_offers.select("plan_name"))
              .groupBy("plan_name").agg(F.count(F.lit(1)).alias("activations")))
    return plans.select(*PLAN_COLS).join(counts, "plan_name").select(*PLAN_COLS, "activations")


PLAN_ACTIVATION_COUNTS_SQL = """
SELECT p.plan_name, p.minute_quota, p.message_quota, p.data_quota, p.price, count(*) AS activations
FROM plans p JOIN (SELECT plan_name FROM active_offers UNION ALL SELECT plan_name FROM inactive_offers) o
  ON o.plan_name = p.plan_name
GROUP BY p.plan_name, p.minute_quota, p.message_quota, p.data_quota, p.price
"""


def _plan_sims(active_offers: DataFrame, inactive_offers: DataFrame) -> DataFrame:
    return active_offers.select("plan_name", "sim_code").unionByName(inactive_offers.select("plan_name", "sim_code"))


def plan_sim_reach(plans: DataFrame, active_offers: DataFrame, inactive_offers: DataFrame) -> DataFrame:
    """Per plan, the exact number of distinct SIMs that hold or held it."""
    reach = (_plan_sims(active_offers, inactive_offers).distinct()
             .groupBy("plan_name").agg(F.count("sim_code").alias("sim_count")))
    return plans.select(*PLAN_COLS).join(reach, "plan_name").select(*PLAN_COLS, "sim_count")


PLAN_SIM_REACH_SQL = """
SELECT p.plan_name, p.minute_quota, p.message_quota, p.data_quota, p.price, count(DISTINCT o.sim_code) AS sim_count
FROM plans p JOIN (SELECT plan_name, sim_code FROM active_offers UNION ALL
                   SELECT plan_name, sim_code FROM inactive_offers) o ON o.plan_name = p.plan_name
GROUP BY p.plan_name, p.minute_quota, p.message_quota, p.data_quota, p.price
"""


def plan_sim_reach_approx(plans: DataFrame, active_offers: DataFrame, inactive_offers: DataFrame,
                          rsd: float = 0.01) -> DataFrame:
    """Per plan, a HyperLogLog++ estimate of its distinct SIMs (relative standard error ``rsd``).

    The sketch is merged map-side, so no (plan, SIM) pair is ever shuffled: the
    shuffle carries one small register array per plan and partition.
    """
    names = plans.select("plan_name").distinct()
    est = (_plan_sims(active_offers, inactive_offers).join(names, "plan_name", "left_semi")
           .groupBy("plan_name")
           .agg(F.approx_count_distinct("sim_code", rsd).cast("double").alias("sim_count_estimate")))
    return est


PLAN_SIM_REACH_APPROX_SQL = """
SELECT o.plan_name, CAST(count(DISTINCT o.sim_code) AS DOUBLE) AS sim_count_estimate
FROM (SELECT plan_name, sim_code FROM active_offers UNION ALL SELECT plan_name, sim_code FROM inactive_offers) o
WHERE o.plan_name IN (SELECT plan_name FROM plans)
GROUP BY o.plan_name
"""


def sim_statement(ledger_df: DataFrame, phone: str) -> DataFrame:
    """One phone's ledger movements whose amount is neither zero nor null."""
    return ledger_df.filter((F.col("phone") == F.lit(phone)) & (F.col("amount") != 0))


SIM_STATEMENT_SQL = """
SELECT * FROM (""" + LEDGER_SQL + """) l
WHERE l.phone = '3000999111' AND l.amount <> 0
"""


def statement_rows(ledger_df: DataFrame) -> DataFrame:
    return ledger_df.filter(F.col("amount") != 0)


def all_sim_statements(ledger_df: DataFrame) -> DataFrame:
    """Per phone: number of non-zero movements, money in, money out, first and last date."""
    rows = statement_rows(ledger_df)
    money = "decimal(17,2)"
    return (rows.groupBy("phone").agg(
        F.count(F.lit(1)).alias("movements"),
        F.coalesce(F.sum(F.when(F.col("amount") > 0, F.col("amount"))), F.lit(0)).cast(money).alias("credited"),
        F.coalesce(F.sum(F.when(F.col("amount") < 0, F.col("amount"))), F.lit(0)).cast(money).alias("debited"),
        F.min("event_date").alias("first_date"),
        F.max("event_date").alias("last_date")))


ALL_SIM_STATEMENTS_SQL = """
SELECT phone, count(*) AS movements,
       CAST(coalesce(sum(CASE WHEN amount > 0 THEN amount END), 0) AS DECIMAL(17,2)) AS credited,
       CAST(coalesce(sum(CASE WHEN amount < 0 THEN amount END), 0) AS DECIMAL(17,2)) AS debited,
       min(event_date) AS first_date, max(event_date) AS last_date
FROM (""" + LEDGER_SQL + """) l
WHERE amount <> 0
GROUP BY phone
"""


def average_spend(usage: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """Per phone, minus the mean non-zero cost of its calls and messages in ``year``.

    Costs are summed as integer cents and divided once, so the mean is exact up to
    the final division.
    """
    rows = usage.filter(_in_year("event_date", year) & (F.col("cost") != 0))
    return (rows.groupBy("phone")
            .agg(F.sum(to_cents("cost")).alias("_cents"), F.count(F.lit(1)).alias("_n"))
            .select("phone", (-(F.col("_cents").cast("double") / F.col("_n")) / 100.0).alias("avg_spend")))


AVERAGE_SPEND_SQL = """
SELECT phone, -(CAST(sum(CAST(cost * 100 AS BIGINT)) AS DOUBLE) / count(*)) / 100.0 AS avg_spend
FROM (SELECT phone, event_date, cost FROM calls UNION ALL SELECT phone, event_date, cost FROM messages) u
WHERE u.event_date >= DATE '2024-01-01' AND u.event_date < DATE '2025-01-01' AND u.cost <> 0
GROUP BY phone
"""


def _offers_per_sim(active_offers: DataFrame) -> DataFrame:
    return active_offers.groupBy("sim_code").agg(F.count(F.lit(1)).alias("offers"))


def top_paid_multi_offer_staff(staff: DataFrame, contracts: DataFrame, active_sims: DataFrame,
                               active_offers: DataFrame, min_offers: int = 2) -> DataFrame:
    """Current staff on the top salary of all open contracts who own an active SIM
    carrying at least ``min_offers`` active offers. Ties kept."""
    top = contracts.filter(F.col("end_date").isNull()).agg(F.max("salary").alias("_top"))
    owners = (active_sims.select("sim_code", "tax_code")
              .join(_offers_per_sim(active_offers).filter(F.col("offers") >= min_offers), "sim_code", "left_semi")
              .select("tax_code"))
    # ``top`` is a global aggregate: exactly one row, so broadcasting it is bounded.
    return (staff.join(F.broadcast(top), staff["salary"] == F.col("_top"))
            .join(owners, "tax_code", "left_semi")
            .select(*STAFF_COLS))


TOP_PAID_MULTI_OFFER_STAFF_SQL = """
SELECT s.* FROM (""" + CURRENT_STAFF_SQL + """) s
WHERE s.salary = (SELECT max(salary) FROM contracts WHERE end_date IS NULL)
  AND s.tax_code IN (SELECT a.tax_code FROM active_sims a
                     WHERE (SELECT count(*) FROM active_offers o WHERE o.sim_code = a.sim_code) >= 2)
"""


def _qualified_staff(staff: DataFrame, contracts: DataFrame, active_sims: DataFrame, inactive_sims: DataFrame,
                     min_contracts: int) -> DataFrame:
    many = (contracts.groupBy("tax_code").agg(F.count(F.lit(1)).alias("_n"))
            .filter(F.col("_n") >= min_contracts).select("tax_code"))
    return (staff.join(many, "tax_code", "left_semi")
            .join(active_sims.select("tax_code"), "tax_code", "left_semi")
            .join(inactive_sims.select("tax_code"), "tax_code", "left_semi"))


def site_graduate_headcount(staff: DataFrame, contracts: DataFrame, degrees: DataFrame, active_sims: DataFrame,
                            inactive_sims: DataFrame, min_contracts: int = 3, salary_above: int = 1400) -> DataFrame:
    """Per site, qualifying current staff, kept where their mean salary exceeds ``salary_above``.

    Qualifying: a faculty degree, ``min_contracts`` or more contracts, an active and an
    archived SIM. The mean test is done in integers: sum > bound * count.
    """
    q = (_qualified_staff(staff, contracts, active_sims, inactive_sims, min_contracts)
         .join(graduates(degrees), "tax_code", "left_semi"))
    return (q.groupBy("site_code")
            .agg(F.count(F.lit(1)).alias("headcount"), F.sum(F.col("salary").cast("long")).alias("_sum"))
            .filter(F.col("_sum") > F.col("headcount") * F.lit(salary_above))
            .select("site_code", "headcount"))


def site_graduate_headcount_weighted(staff: DataFrame, contracts: DataFrame, degrees: DataFrame,
                                     active_sims: DataFrame, inactive_sims: DataFrame, min_contracts: int = 3,
                                     salary_above: int = 1400) -> DataFrame:
    """As ``site_graduate_headcount``, but each salary enters the mean once per faculty
    degree while each person is counted once."""
    q = (_qualified_staff(staff, contracts, active_sims, inactive_sims, min_contracts)
         .join(graduates(degrees), "tax_code"))
    return (q.groupBy("site_code")
            .agg(F.countDistinct("tax_code").alias("headcount"), F.count(F.lit(1)).alias("_n"),
                 F.sum(F.col("salary").cast("long")).alias("_sum"))
            .filter(F.col("_sum") > F.col("_n") * F.lit(salary_above))
            .select("site_code", "headcount"))


def yearly_activity_counts(active_sims: DataFrame, topups: DataFrame, calls: DataFrame, messages: DataFrame,
                           year: int = REPORT_YEAR) -> DataFrame:
    """Per active SIM: top-ups, outgoing calls and sent messages in ``year`` (0 when none)."""
    def per_phone(df: DataFrame, name: str, cond=None) -> DataFrame:
        f = _in_year("event_date", year)
        if cond is not None:
            f = f & cond
        return df.filter(f).groupBy("phone").agg(F.count(F.lit(1)).alias(name))

    t = per_phone(topups, "topups")
    c = per_phone(calls, "outgoing_calls", F.col("status") == "outgoing")
    m = per_phone(messages, "sent_messages", F.col("status") == "sent")
    out = (active_sims.select("sim_code", "phone")
           .join(t, "phone", "left").join(c, "phone", "left").join(m, "phone", "left"))
    return out.select("sim_code", "phone",
                      *[F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n)
                        for n in ("topups", "outgoing_calls", "sent_messages")])


YEARLY_ACTIVITY_COUNTS_SQL = """
SELECT s.sim_code, s.phone,
  (SELECT count(*) FROM topups t WHERE t.phone = s.phone AND year(t.event_date) = 2024) AS topups,
  (SELECT count(*) FROM calls c WHERE c.phone = s.phone AND year(c.event_date) = 2024
      AND c.status = 'outgoing') AS outgoing_calls,
  (SELECT count(*) FROM messages m WHERE m.phone = s.phone AND year(m.event_date) = 2024
      AND m.status = 'sent') AS sent_messages
FROM active_sims s
"""


def engaged_subscribers(active_sims: DataFrame, persons: DataFrame, active_offers: DataFrame, topups: DataFrame,
                        calls: DataFrame, messages: DataFrame, year: int = REPORT_YEAR, min_topups: int = 10,
                        min_calls: int = 1, min_messages: int = 1) -> DataFrame:
    """Owners and phones of active SIMs with an active offer and enough activity in ``year``."""
    counts = yearly_activity_counts(active_sims, topups, calls, messages, year)
    sims = (counts.filter((F.col("topups") >= min_topups) & (F.col("outgoing_calls") >= min_calls)
                          & (F.col("sent_messages") >= min_messages))
            .join(active_offers.select("sim_code"), "sim_code", "left_semi")
            .join(active_sims.select("sim_code", "tax_code"), "sim_code"))
    return sims.join(persons.select(*PERSON_COLS), "tax_code").select(*PERSON_COLS, "phone")


ENGAGED_SUBSCRIBERS_SQL = """
SELECT p.tax_code, p.first_name, p.last_name, p.address, p.birth_date, y.phone
FROM (""" + YEARLY_ACTIVITY_COUNTS_SQL + """) y
JOIN active_sims s ON s.sim_code = y.sim_code
JOIN persons p ON p.tax_code = s.tax_code
WHERE y.topups >= 10 AND y.outgoing_calls >= 1 AND y.sent_messages >= 1
  AND EXISTS (SELECT 1 FROM active_offers o WHERE o.sim_code = s.sim_code)
"""


def longest_calls(persons: DataFrame, active_sims: DataFrame, calls: DataFrame) -> DataFrame:
    """Each active SIM's longest call or calls (all ties, any status) with the owner's details.

    The maximum per phone is a partial aggregate; the calls matching it are found by
    an equi-join on (phone, duration), so a very busy phone is never sorted in one task.
    """
    longest = calls.groupBy("phone").agg(F.max("duration_us").alias("duration_us"))
    top = calls.join(longest, ["phone", "duration_us"], "left_semi")
    call_cols = ["phone", "event_date", "time_us", "peer_phone", "duration_us", "status", "cost"]
    return (top.select(*call_cols)
            .join(active_sims.select("phone", "tax_code"), "phone")
            .join(persons.select(*PERSON_COLS), "tax_code")
            .select(*PERSON_COLS, *call_cols))


LONGEST_CALLS_SQL = """
SELECT p.tax_code, p.first_name, p.last_name, p.address, p.birth_date,
       c.phone, c.event_date, c.time_us, c.peer_phone, c.duration_us, c.status, c.cost
FROM calls c
JOIN active_sims s ON s.phone = c.phone
JOIN persons p ON p.tax_code = s.tax_code
WHERE c.duration_us = (SELECT max(c2.duration_us) FROM calls c2 WHERE c2.phone = c.phone)
"""


def dormant_sims(active_sims: DataFrame, topups: DataFrame, calls: DataFrame, messages: DataFrame,
                 data_sessions: DataFrame, as_of: dt.date, idle_days: int = 90) -> DataFrame:
    """Active SIMs with no top-up, call, message or data session in the ``idle_days``
    days up to ``as_of``: their last activity date (null if never) and days idle."""
    last = None
    for df in (topups, calls, messages, data_sessions):
        part = df.filter(F.col("event_date") <= F.lit(as_of)).groupBy("phone").agg(F.max("event_date").alias("_d"))
        last = part if last is None else last.unionByName(part)
    last = last.groupBy("phone").agg(F.max("_d").alias("last_activity"))
    since = F.date_sub(F.lit(as_of), idle_days)
    return (active_sims.select("sim_code", "phone", "tax_code").join(last, "phone", "left")
            .filter(F.col("last_activity").isNull() | (F.col("last_activity") <= since))
            .select("sim_code", "phone", "tax_code", "last_activity",
                    F.datediff(F.lit(as_of), F.col("last_activity")).alias("days_idle")))


DORMANT_SIMS_SQL = """
WITH u AS (SELECT phone, event_date FROM topups UNION ALL SELECT phone, event_date FROM calls
           UNION ALL SELECT phone, event_date FROM messages UNION ALL SELECT phone, event_date FROM data_sessions),
l AS (SELECT phone, max(event_date) AS last_activity FROM u WHERE event_date <= DATE '2025-02-01' GROUP BY phone)
SELECT s.sim_code, s.phone, s.tax_code, l.last_activity, CAST(DATE '2025-02-01' - l.last_activity AS INTEGER) AS days_idle
FROM active_sims s LEFT JOIN l ON l.phone = s.phone
WHERE l.last_activity IS NULL OR l.last_activity <= DATE '2025-02-01' - 90
"""


# ---------------------------------------------------------------- jobs over a snapshot folder

def run_current_staff(spark: SparkSession, path: str) -> DataFrame:
    return current_staff(*(read_table(spark, path, t) for t in ("contracts", "employees", "persons")))


def run_usage_log(spark: SparkSession, path: str) -> DataFrame:
    return usage_log(read_table(spark, path, "calls"), read_table(spark, path, "messages"))


def run_ledger(spark: SparkSession, path: str) -> DataFrame:
    return ledger(*(read_table(spark, path, t) for t in ("calls", "messages", "topups")))


def run_plan_activation_counts(spark: SparkSession, path: str) -> DataFrame:
    return plan_activation_counts(*(read_table(spark, path, t) for t in ("plans", "active_offers", "inactive_offers")))


def run_plan_sim_reach(spark: SparkSession, path: str) -> DataFrame:
    return plan_sim_reach(*(read_table(spark, path, t) for t in ("plans", "active_offers", "inactive_offers")))


def run_plan_sim_reach_approx(spark: SparkSession, path: str) -> DataFrame:
    return plan_sim_reach_approx(*(read_table(spark, path, t) for t in ("plans", "active_offers", "inactive_offers")))


def run_sim_statement(spark: SparkSession, path: str, phone: str = "3000999111") -> DataFrame:
    return sim_statement(run_ledger(spark, path), phone)


def run_all_sim_statements(spark: SparkSession, path: str, out: str | None = None,
                           partitions: int | None = None) -> DataFrame:
    """Totals per phone; the statement rows are written clustered by phone.

    Rows are range-partitioned on (phone, date, time) and sorted the same way, so each
    phone's statement is one ordered run over consecutive files, and a very busy
    phone is split across several tasks instead of one (one folder per phone would
    not survive millions of phones).
    """
    out = out or run_dir(spark, "all_sim_statements")
    rows = statement_rows(run_ledger(spark, path))
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = ["phone", "event_date", "time_us"]
    write_parquet(rows.repartitionByRange(n, *order).sortWithinPartitions(*order), f"{out}/statements")
    stored = spark.read.parquet(f"{out}/statements")
    return all_sim_statements(stored)


def run_average_spend(spark: SparkSession, path: str, year: int = REPORT_YEAR) -> DataFrame:
    return average_spend(run_usage_log(spark, path), year)


def run_top_paid_multi_offer_staff(spark: SparkSession, path: str, min_offers: int = 2) -> DataFrame:
    staff = run_current_staff(spark, path)
    return top_paid_multi_offer_staff(staff, read_table(spark, path, "contracts"), read_table(spark, path, "active_sims"),
                                      read_table(spark, path, "active_offers"), min_offers)


def run_yearly_activity_counts(spark: SparkSession, path: str, year: int = REPORT_YEAR) -> DataFrame:
    return yearly_activity_counts(*(read_table(spark, path, t) for t in ("active_sims", "topups", "calls", "messages")),
                                  year=year)


def run_engaged_subscribers(spark: SparkSession, path: str, year: int = REPORT_YEAR) -> DataFrame:
    names = ("active_sims", "persons", "active_offers", "topups", "calls", "messages")
    return engaged_subscribers(*(read_table(spark, path, t) for t in names), year=year)


def run_longest_calls(spark: SparkSession, path: str) -> DataFrame:
    return longest_calls(*(read_table(spark, path, t) for t in ("persons", "active_sims", "calls")))


def run_dormant_sims(spark: SparkSession, path: str, as_of: dt.date = AS_OF, idle_days: int = 90) -> DataFrame:
    names = ("active_sims", "topups", "calls", "messages", "data_sessions")
    return dormant_sims(*(read_table(spark, path, t) for t in names), as_of=as_of, idle_days=idle_days)


# ---------------------------------------------------------------- payers and staffing

def topup_payers(clean_topups: DataFrame, active_sims: DataFrame, account_holders: DataFrame) -> DataFrame:
    """Per paying account the phones it tops up, and whether any belongs to someone who isn't its holder."""
    paid = clean_topups.groupBy("iban", "phone").agg(F.count(F.lit(1)).alias("topups"), F.sum("amount").cast("long").alias("amount"))
    holders = account_holders.select("iban", "tax_code").distinct()
    owned = (paid.select("iban", "phone").join(active_sims.select("phone", "tax_code"), "phone")
             .join(holders, ["iban", "tax_code"], "left_semi").select("iban", "phone", F.lit(True).alias("_own")).distinct())
    held = holders.select("iban").distinct().withColumn("_held", F.lit(True))
    rows = (paid.join(owned, ["iban", "phone"], "left").join(held, "iban", "left")
            .withColumn("other_owner", F.when(F.col("_held"), F.col("_own").isNull())))
    others = rows.groupBy("iban").agg(F.max("other_owner").alias("pays_for_others"))
    return rows.join(others, "iban").select("iban", "phone", "topups", "amount", "other_owner", "pays_for_others")


def run_topup_payers(spark: SparkSession, path: str) -> DataFrame:
    sims = read_table(spark, path, "active_sims")
    clean = validate_feed(read_table(spark, path, "topups", ordered=True), "topups", sims).filter(F.col("reason").isNull())
    return topup_payers(clean, sims, read_table(spark, path, "account_holders"))


def site_staffing(contracts: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Per site and month, the people employed on its first day, their salaries and the directors.

    Each contract is counted in the months it spans, so the months come from the contracts.
    """
    first = F.trunc(F.col("start_date"), "month")
    first = F.when(F.col("start_date") > first, F.add_months(first, 1)).otherwise(first)
    last = F.least(F.trunc(F.date_sub(F.coalesce("end_date", F.date_add(F.lit(as_of), 1)), 1), "month"), F.trunc(F.lit(as_of), "month"))
    months = contracts.withColumns({"_a": first, "_b": last}).filter("_a <= _b").withColumn(
        "month", F.explode(F.sequence("_a", "_b", F.expr("interval 1 month"))))
    return months.groupBy("site_code", "month").agg(
        F.countDistinct("tax_code").alias("headcount"), F.sum("salary").cast("long").alias("salaries"),
        F.countDistinct(F.when(F.col("role") == "director", F.col("tax_code"))).alias("directors"))


def run_site_staffing_by_month(spark: SparkSession, path: str, as_of: dt.date = AS_OF) -> DataFrame:
    accepted = ingest_contracts(read_table(spark, path, "contracts", ordered=True), read_table(spark, path, "employees"))
    return site_staffing(accepted.filter(F.col("reason").isNull()), as_of)


def customer_overview(db: dict[str, DataFrame], statements: DataFrame) -> DataFrame:
    """One row per tax code with what the operator knows of that customer.

    Names and address come from the newest registration (``persons`` has ``_seq``). Money
    movements are the ``statements`` of the phones on the customer's active SIMs. Every fact is
    aggregated to its SIM, phone or owner before it meets the others.
    """
    count, money = F.count(F.lit(1)), "decimal(17,2)"
    newest = (db["persons"].filter(F.col("tax_code").isNotNull()).groupBy("tax_code")
              .agg(F.max_by(F.struct("first_name", "last_name", "address"), SEQ).alias("_p")).select("tax_code", "_p.*"))
    sims = db["active_sims"]
    facts = [
        sims.groupBy("tax_code").agg(count.alias("active_sims"), F.sum("credit").alias("credit")),
        db["inactive_sims"].groupBy("tax_code").agg(count.alias("archived_sims")),
        sims.select("tax_code", "sim_code").distinct().join(db["active_offers"].groupBy("sim_code").agg(count.alias("_n")), "sim_code")
            .groupBy("tax_code").agg(F.sum("_n").alias("active_offers")),
        db["account_holders"].groupBy("tax_code").agg(F.countDistinct("iban").alias("accounts")),
        sims.select("tax_code", "phone").distinct().join(statements, "phone").groupBy("tax_code").agg(
            F.sum("credited").alias("credited"), F.sum("debited").alias("debited"), F.max("last_date").alias("last_movement")),
        db["employees"].select("tax_code", F.lit(True).alias("is_employee")).distinct(),
    ]
    out = newest
    for fact in facts:
        out = out.join(fact, "tax_code", "left")

    def amount(c: str) -> F.Column:
        return F.coalesce(F.col(c), F.lit(0)).cast(money).alias(c)

    def number(c: str) -> F.Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)

    return out.select("tax_code", "first_name", "last_name", "address", number("active_sims"), number("archived_sims"), amount("credit"),
                      number("active_offers"), number("accounts"), amount("credited"), amount("debited"), "last_movement",
                      F.coalesce("is_employee", F.lit(False)).alias("is_employee"))


CUSTOMER_OVERVIEW_SQL = """
WITH p AS (SELECT *, row_number() OVER () AS n FROM persons),
newest AS (SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY tax_code ORDER BY n DESC) = 1),
moves AS (SELECT s.tax_code, sum(m.credited) AS credited, sum(m.debited) AS debited, max(m.last_date) AS last_movement
          FROM (SELECT DISTINCT tax_code, phone FROM active_sims) s JOIN (""" + ALL_SIM_STATEMENTS_SQL + """) m USING (phone) GROUP BY 1),
sims AS (SELECT tax_code, count(*) AS n, sum(credit) AS credit FROM active_sims GROUP BY 1),
gone AS (SELECT tax_code, count(*) AS n FROM inactive_sims GROUP BY 1),
offers AS (SELECT s.tax_code, count(*) AS n FROM (SELECT DISTINCT tax_code, sim_code FROM active_sims) s JOIN active_offers USING (sim_code) GROUP BY 1),
banks AS (SELECT tax_code, count(DISTINCT iban) AS n FROM account_holders GROUP BY 1)
SELECT w.tax_code, w.first_name, w.last_name, w.address, coalesce(sims.n, 0) AS active_sims, coalesce(gone.n, 0) AS archived_sims,
  CAST(coalesce(sims.credit, 0) AS DECIMAL(17,2)) AS credit, coalesce(offers.n, 0) AS active_offers, coalesce(banks.n, 0) AS accounts,
  CAST(coalesce(moves.credited, 0) AS DECIMAL(17,2)) AS credited, CAST(coalesce(moves.debited, 0) AS DECIMAL(17,2)) AS debited,
  moves.last_movement, w.tax_code IN (SELECT tax_code FROM employees WHERE tax_code IS NOT NULL) AS is_employee
FROM newest w LEFT JOIN sims USING (tax_code) LEFT JOIN gone USING (tax_code) LEFT JOIN offers USING (tax_code)
  LEFT JOIN banks USING (tax_code) LEFT JOIN moves USING (tax_code)
WHERE w.tax_code IS NOT NULL
"""


def run_customer_overview(spark: SparkSession, path: str) -> DataFrame:
    db = {t: read_table(spark, path, t, ordered=t == "persons")
          for t in ("persons", "employees", "active_sims", "inactive_sims", "active_offers", "account_holders")}
    return customer_overview(db, all_sim_statements(run_ledger(spark, path)))
