"""Jobs that look ahead for customers, and usage by who held a number.

Reminders list SIMs whose credit won't renew what falls due, advice finds the cheapest plan for
what a SIM really uses, and usage is given to the SIM that held a reused number on each day.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simledger.catalog import AS_OF, MINUTE_MICROS, REPORT_YEAR, TABLES, USAGE_FEEDS
from simledger.functions.first_come import earliest_per_key
from simledger.operators.ingest import validate_feed
from simledger.sources.tables import load_snapshot, read_table, write_parquet
from simledger.session import run_dir

#: The smallest top-up that is accepted, in euros.
LEAST_TOPUP = 5


def renewal_reminders(active_offers: DataFrame, active_sims: DataFrame, plans: DataFrame, as_of: dt.date = AS_OF, days: int = 7) -> DataFrame:
    """SIMs whose credit doesn't exceed the fees of their offers due by ``as_of`` + ``days``, and the top-up that would.

    An overdue offer is due on ``as_of``. Offers that expire first, by themselves or with their
    SIM, are archived before they cost anything and don't count.
    """
    price = plans.select("plan_name", F.col("price").cast("long").alias("price")).dropDuplicates(["plan_name"])
    due = (active_offers.where(F.col("renews_on") <= F.date_add(F.lit(as_of), days))
           .select("plan_name", "sim_code", "expires_on", F.greatest("renews_on", F.lit(as_of)).alias("due")).where("expires_on > due").drop("expires_on"))
    owed = due.join(price, "plan_name").join(active_sims.select("sim_code", "phone", "tax_code", "credit", "expires_on"), "sim_code").where("expires_on > due")
    short = owed.groupBy("sim_code", "phone", "tax_code", "credit").agg(F.min("due").alias("first_due"), F.count("*").alias("offers"), F.sum("price").alias("fees"))
    missing = F.floor(F.col("fees") - F.col("credit")).cast("long") + 1
    return short.where("credit <= fees").select("sim_code", "phone", "tax_code", "first_due", "offers", "fees", "credit",
                                                F.greatest(missing, F.lit(LEAST_TOPUP)).cast("long").alias("top_up"))


def run_renewal_reminders(spark: SparkSession, path: str, as_of: dt.date = AS_OF, days: int = 7) -> DataFrame:
    db = load_snapshot(spark, path, ("active_offers", "active_sims", "plans"))
    return renewal_reminders(db["active_offers"], db["active_sims"], db["plans"], as_of, days)


RENEWAL_REMINDERS_SQL = """
WITH due AS (
  SELECT o.sim_code, p.price, greatest(o.renews_on, DATE '2025-02-01') AS due
  FROM active_offers o JOIN plans p USING (plan_name) JOIN active_sims s USING (sim_code)
  WHERE o.renews_on <= DATE '2025-02-08' AND o.expires_on > greatest(o.renews_on, DATE '2025-02-01') AND s.expires_on > greatest(o.renews_on, DATE '2025-02-01')),
owed AS (SELECT sim_code, min(due) AS first_due, count(*) AS offers, sum(price) AS fees FROM due GROUP BY sim_code)
SELECT sim_code, s.phone, s.tax_code, first_due, offers, fees, s.credit, greatest(5, floor(fees - s.credit) + 1) AS top_up
FROM owed JOIN active_sims s USING (sim_code) WHERE s.credit <= fees
"""


def monthly_needs(feeds: dict[str, DataFrame]) -> DataFrame:
    """(phone, minutes, messages, data): the largest total of any calendar month, each by itself."""
    used = {"calls": (F.col("status") == "outgoing", F.floor(F.col("duration_us") / MINUTE_MICROS), "minutes"),
            "messages": (F.col("status") == "sent", F.lit(1), "messages"), "data_sessions": (F.lit(True), F.col("data_used"), "data")}
    parts = [feeds[feed].where(counts).select("phone", F.trunc("event_date", "month").alias("month"), F.lit(name).alias("what"), units.cast("long").alias("units"))
             for feed, (counts, units, name) in used.items()]
    totals = reduce(DataFrame.unionByName, parts).groupBy("phone", "month", "what").agg(F.sum("units").alias("units"))
    return totals.groupBy("phone").agg(*(F.coalesce(F.max(F.when(F.col("what") == name, F.col("units"))), F.lit(0)).alias(name) for _, _, name in used.values()))


def plan_advice(active_sims: DataFrame, active_offers: DataFrame, plans: DataFrame, feeds: dict[str, DataFrame]) -> DataFrame:
    """For every active SIM its busiest months, what its offers cost, and the cheapest plan that covers those months.

    A need of 0 is covered by any quota, null included. Data must stay below the quota, as a
    session is only served by an offer that holds more. At equal price the first plan by name counts.
    """
    price = plans.select("plan_name", F.col("price").cast("long").alias("price")).dropDuplicates(["plan_name"])
    fees = active_offers.join(price, "plan_name").groupBy("sim_code").agg(F.sum("price").alias("fees"))
    names = ("minutes", "messages", "data", "fees")
    needs = (active_sims.select("sim_code", "phone").join(monthly_needs(feeds), "phone", "left").join(fees, "sim_code", "left")
             .select("sim_code", *(F.coalesce(n, F.lit(0)).alias(n) for n in names)))
    # The catalogue of plans is small and doesn't grow with customers: one array, cheapest first.
    catalogue = plans.agg(F.sort_array(F.collect_list(F.struct("price", "plan_name", "minute_quota", "message_quota", "data_quota")))).scalar()

    def covers(plan):
        enough = lambda need, ok: (F.col(need) == 0) | F.coalesce(ok, F.lit(False))
        return (enough("minutes", plan["minute_quota"] >= F.col("minutes")) & enough("messages", plan["message_quota"] >= F.col("messages"))
                & enough("data", plan["data_quota"] > F.col("data")))

    best = needs.withColumn("catalogue", catalogue).withColumn("best", F.get(F.filter("catalogue", covers), F.lit(0)))
    return best.select("sim_code", *names, F.col("best.plan_name").alias("best_plan"), F.col("best.price").alias("best_price"),
                       (F.col("fees") - F.col("best.price")).alias("saving"))


def run_plan_advice(spark: SparkSession, path: str, year: int = REPORT_YEAR) -> DataFrame:
    """Plan advice from the clean usage of a year."""
    db = load_snapshot(spark, path, ("active_sims", "active_offers", "plans"))
    feeds = {}
    for feed in ("calls", "messages", "data_sessions"):
        # Copies of a row have its date, so other years can't hold one.
        rows = read_table(spark, path, feed, ordered=True).where(F.col("event_date").between(F.lit(dt.date(year, 1, 1)), F.lit(dt.date(year, 12, 31))))
        feeds[feed] = validate_feed(rows, feed, db["active_sims"]).where("reason is null")
    return plan_advice(db["active_sims"], db["active_offers"], db["plans"], feeds)


def with_holder(usage: DataFrame, active_sims: DataFrame, inactive_sims: DataFrame) -> DataFrame:
    """``usage`` (with phone and event_date) with the sim_code and tax_code that held the phone that day, null if none did.

    An archived SIM held its phone until the day before it was deactivated. Of several holders the
    one activated last counts, then an active before an archived one, then the largest code.
    """
    sims = active_sims.select("phone", "sim_code", "tax_code", "activated_on", F.lit(None).cast("date").alias("until"), F.lit(True).alias("active")).unionByName(
        inactive_sims.select("phone", "sim_code", "tax_code", "activated_on", F.col("deactivated_on").alias("until"), F.lit(False).alias("active")))
    by_phone = sims.groupBy("phone").agg(F.sort_array(F.collect_list(F.struct("activated_on", "active", "sim_code", "tax_code", "until")), asc=False).alias("_sims"))
    day = F.col("event_date")
    holds = F.filter("_sims", lambda s: (s["activated_on"] <= day) & (s["until"].isNull() | (day < s["until"])))
    held = usage.join(by_phone, "phone", "left").withColumn("_held", F.get(holds, F.lit(0)))
    return held.select(*usage.columns, "_held.sim_code", "_held.tax_code")


def run_usage_by_sim_holder(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Usage and money of each phone by the SIM and owner that held it on the day; repeated rows count once.

    The rows of each feed are written with their holder under ``out``.
    """
    out = out or run_dir(spark, "usage_by_sim_holder")
    db = load_snapshot(spark, path, ("active_sims", "inactive_sims"))
    parts = []
    for feed in USAGE_FEEDS:
        rows = earliest_per_key(read_table(spark, path, feed, ordered=True), list(TABLES[feed].key)).where("_first").select(*TABLES[feed].names)
        write_parquet(with_holder(rows, db["active_sims"], db["inactive_sims"]), f"{out}/{feed}")
        money = {"topups": ("amount", "0"), "calls": ("0", "cost"), "messages": ("0", "cost")}.get(feed, ("0", "0"))
        parts.append(spark.read.parquet(f"{out}/{feed}").select("phone", "sim_code", "tax_code", "event_date", F.expr(money[0]).cast("long").alias("topped"),
                                                                F.expr(money[1]).cast("decimal(17,2)").alias("cost")))
    return reduce(DataFrame.unionByName, parts).groupBy("phone", "sim_code", "tax_code").agg(
        F.count("*").alias("events"), F.coalesce(F.sum("topped"), F.lit(0)).alias("topped_up"), F.coalesce(F.sum("cost"), F.lit(0)).cast("decimal(17,2)").alias("spent"),
        F.min("event_date").alias("first_date"), F.max("event_date").alias("last_date"))


#: Rows of one key differ in other columns, so each feed's first is chosen by its place in the file.
USAGE_BY_SIM_HOLDER_SQL = """
WITH u AS (
  SELECT phone, event_date, CAST(amount AS BIGINT) AS topped, 0 AS cost FROM (
    SELECT *, row_number() OVER (PARTITION BY iban, phone, event_date, time_us ORDER BY file_row_number) AS k FROM read_parquet('{path}/topups.parquet', file_row_number = true)) WHERE k = 1
  UNION ALL SELECT phone, event_date, 0, cost FROM (
    SELECT *, row_number() OVER (PARTITION BY phone, event_date, time_us, peer_phone ORDER BY file_row_number) AS k FROM read_parquet('{path}/calls.parquet', file_row_number = true)) WHERE k = 1
  UNION ALL SELECT phone, event_date, 0, cost FROM (
    SELECT *, row_number() OVER (PARTITION BY phone, event_date, time_us, peer_phone, status ORDER BY file_row_number) AS k FROM read_parquet('{path}/messages.parquet', file_row_number = true)) WHERE k = 1
  UNION ALL SELECT DISTINCT ON (phone, event_date, time_us) phone, event_date, 0, 0 FROM data_sessions),
s AS (SELECT phone, sim_code, tax_code, activated_on, DATE '9999-01-01' AS until, 1 AS active FROM active_sims
      UNION ALL SELECT phone, sim_code, tax_code, activated_on, deactivated_on, 0 FROM inactive_sims),
h AS (SELECT d.phone, d.event_date, s.sim_code, s.tax_code,
        row_number() OVER (PARTITION BY d.phone, d.event_date ORDER BY s.activated_on DESC, s.active DESC, s.sim_code DESC) AS k
      FROM (SELECT DISTINCT phone, event_date FROM u) d JOIN s ON s.phone = d.phone AND s.activated_on <= d.event_date AND d.event_date < s.until)
SELECT u.phone, h.sim_code, h.tax_code, count(*), sum(topped), coalesce(sum(cost), 0), min(u.event_date), max(u.event_date)
FROM u LEFT JOIN h ON h.phone = u.phone AND h.event_date = u.event_date AND h.k = 1 GROUP BY ALL
"""
