"""Plan-shape checks: filters reach the scan, hot keys are not windowed, folds shuffle."""

from pyspark.sql import functions as F

from simledger.functions.first_come import earliest_per_key
from simledger.functions.fold import ordered_fold
from simledger.operators import planning
from simledger.operators import quality as Q
from simledger.operators import reports as R
from simledger.sources.tables import BATCHES_BY_ROWS, SEQ, read_table, stored, with_file_order


def _plan(df) -> str:
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_average_spend_pushes_year_and_prunes_columns(spark, sf001):
    plan = _plan(R.run_average_spend(spark, sf001))
    assert "GreaterThanOrEqual(event_date,2024-01-01)" in plan and "LessThan(event_date,2025-01-01)" in plan
    assert "ReadSchema: struct<phone:string,event_date:date,cost:decimal(6,2)>" in plan


def test_longest_calls_uses_no_window(spark, sf001):
    plan = _plan(R.run_longest_calls(spark, sf001))
    assert "Window" not in plan and "partial_max" in plan


def test_audit_scans_a_table_once_for_all_row_rules(spark, sf001):
    plan = _plan(Q.all_violations(Q.load_snapshot(spark, sf001, ordered=True)))
    scans = [line for line in plan.splitlines() if line.startswith("Location") and "calls.parquet" in line]
    assert len(scans) == 3  # rules on single rows, the key, the phone's SIM


def test_fold_always_shuffles_on_its_key(spark):
    a = spark.range(100).select((F.col("id") % 7).cast("string").alias("k"), F.col("id").alias("v"))
    b = a.groupBy("k").agg(F.sum("v").alias("v"))
    both = a.join(b.select("k"), "k").unionByName(b)
    out = ordered_fold(both, ["k"], ["v"], lambda: (lambda pdf: pdf), "k string, v long")
    assert "hashpartitioning(xxhash64(k" in _plan(out)
    rows = out.collect()
    assert len(rows) == 107


def test_arrival_order_of_several_files_shuffles_no_rows(spark, tmp_path):
    rows = spark.range(60).selectExpr("'P1' as plan_name", "cast(id as smallint) as minute_quota", "cast(null as smallint) as message_quota",
                                      "cast(null as smallint) as data_quota", "cast(1 as smallint) as price")
    rows.repartition(3).write.parquet(f"{tmp_path}/plans.parquet")
    plans = read_table(spark, str(tmp_path), "plans", ordered=True)
    assert "hashpartitioning" not in _plan(plans)
    assert plans.select(SEQ).distinct().count() == 60


def test_rows_find_their_file_without_a_pattern(spark, tmp_path):
    spark.range(6).selectExpr("cast(id as string) as plan_name").repartition(3).write.parquet(f"{tmp_path}/a plan%20é.parquet")
    plans = with_file_order(spark.read.parquet(f"{tmp_path}/a plan%20é.parquet"))
    assert "regexp" not in _plan(plans)
    assert plans.select(SEQ).distinct().count() == 6


def test_settings_hold_while_a_frame_is_stored(spark):
    name = next(iter(BATCHES_BY_ROWS))
    before = spark.conf.get(name)
    rows = stored(spark.range(2), "settings", settings=BATCHES_BY_ROWS)
    assert rows.count() == 2 and spark.conf.get(name) == before != BATCHES_BY_ROWS[name]


def test_first_rows_of_keys_are_found_in_one_shuffle(spark):
    rows = spark.createDataFrame([("a", 1, 3), ("a", 1, 2), ("a", None, 1), ("a", None, 0), ("b", 1, 4)], f"k string, t int, {SEQ} long")
    first = earliest_per_key(rows, ["k", "t"])
    assert _plan(first).count("Arguments: hashpartitioning") == 1
    assert {r[SEQ] for r in first.where("_first").collect()} == {2, 4}


def test_holders_of_phones_are_found_without_a_row_for_each_day(spark, sf001):
    calls, *sims = (read_table(spark, sf001, t) for t in ("calls", "active_sims", "inactive_sims"))
    plan = _plan(planning.with_holder(calls, *sims))
    assert "hashpartitioning(phone" in plan and not any("event_date" in line for line in plan.splitlines() if "hashpartitioning" in line)
