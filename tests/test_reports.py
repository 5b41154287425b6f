import pytest
from pyspark.sql import functions as F

from simledger.catalog import SNAPSHOT_TABLES
from simledger.operators import reports as R

from oracle import assert_same, duck

CASES = [
    ("current_staff", R.run_current_staff, R.CURRENT_STAFF_SQL),
    ("usage_log", R.run_usage_log, R.USAGE_LOG_SQL),
    ("ledger", R.run_ledger, R.LEDGER_SQL),
    ("plan_activation_counts", R.run_plan_activation_counts, R.PLAN_ACTIVATION_COUNTS_SQL),
    ("plan_sim_reach", R.run_plan_sim_reach, R.PLAN_SIM_REACH_SQL),
    ("sim_statement", R.run_sim_statement, R.SIM_STATEMENT_SQL),
    ("average_spend", R.run_average_spend, R.AVERAGE_SPEND_SQL),
    ("top_paid_multi_offer_staff", R.run_top_paid_multi_offer_staff, R.TOP_PAID_MULTI_OFFER_STAFF_SQL),
    ("yearly_activity_counts", R.run_yearly_activity_counts, R.YEARLY_ACTIVITY_COUNTS_SQL),
    ("engaged_subscribers", R.run_engaged_subscribers, R.ENGAGED_SUBSCRIBERS_SQL),
    ("longest_calls", R.run_longest_calls, R.LONGEST_CALLS_SQL),
    ("all_sim_statements", R.run_all_sim_statements, R.ALL_SIM_STATEMENTS_SQL),
    ("customer_overview", R.run_customer_overview, R.CUSTOMER_OVERVIEW_SQL),
    ("dormant_sims", R.run_dormant_sims, R.DORMANT_SIMS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_report_matches_sql(spark, data_dir, name, job, sql, scale):
    path = f"{data_dir}/{scale}"
    n = assert_same(job(spark, path), duck(path, (*SNAPSHOT_TABLES, "account_holders")), sql)
    if scale == "sf0.01" and name != "top_paid_multi_offer_staff":
        assert n > 0


def test_plan_sim_reach_approx_within_error(spark, sf001):
    exact = {r.plan_name: r.sim_count for r in R.run_plan_sim_reach(spark, sf001).collect()}
    est = {r.plan_name: r.sim_count_estimate for r in R.run_plan_sim_reach_approx(spark, sf001).collect()}
    assert set(exact) == set(est)
    for k, v in exact.items():
        assert abs(est[k] - v) <= 0.05 * v


def test_average_spend_example(spark):
    # Costs 0, 1 and 2 in the report year give -1.5; a cost outside the year is ignored.
    rows = [("p", "q", "2024-03-01", 1, "0.00", "C"), ("p", "q", "2024-03-02", 2, "1.00", "M"),
            ("p", "q", "2024-03-03", 3, "2.00", "C"), ("p", "q", "2023-12-31", 4, "9.00", "C")]
    df = spark.createDataFrame(rows, "phone string, peer_phone string, event_date string, time_us long, cost string, kind string")
    df = df.select("phone", "peer_phone", F.to_date("event_date").alias("event_date"), "time_us",
                   F.col("cost").cast("decimal(6,2)").alias("cost"), "kind")
    assert R.average_spend(df, 2024).collect()[0].avg_spend == -1.5


def test_longest_calls_keeps_ties(spark):
    calls = spark.createDataFrame(
        [("1", "2024-01-01", 1, "9", 90_000_000, "incoming", None),
         ("1", "2024-01-01", 2, "9", 90_000_000, "outgoing", None),
         ("1", "2024-01-01", 3, "9", 30_000_000, "outgoing", None)],
        "phone string, event_date string, time_us long, peer_phone string, duration_us long, status string, cost decimal(6,2)")
    sims = spark.createDataFrame([("S", "1", "T")], "sim_code string, phone string, tax_code string")
    persons = spark.createDataFrame([("T", "A", "B", "C", None)],
                                    "tax_code string, first_name string, last_name string, address string, birth_date date")
    out = R.longest_calls(persons, sims, calls).collect()
    assert sorted(r.status for r in out) == ["incoming", "outgoing"]


def test_bulk_statement_agrees_with_single_statement(spark, sf001):
    phone = "3000999111"
    single = R.run_sim_statement(spark, sf001, phone).collect()
    bulk = R.run_all_sim_statements(spark, sf001).filter(F.col("phone") == phone).collect()
    assert len(bulk) == 1 and bulk[0].movements == len(single)
    assert bulk[0].credited == sum(r.amount for r in single if r.amount > 0)
    assert bulk[0].debited == sum(r.amount for r in single if r.amount < 0)
    assert bulk[0].first_date == min(r.event_date for r in single)
