"""Validated appends to a store whose rows have changed since they were accepted."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from simledger.catalog import TABLES
from simledger.functions.first_come import accept_first_come
from simledger.operators import reports
from simledger.operators.ingest import UNIQUE_KEYS, append_validated, apply_defaults

BORN = dt.date(1980, 1, 1)


def person(code, last="L"):
    return (code, "F", last, "A", BORN)


def test_stored_keys_stay_taken(spark):
    schema = TABLES["persons"].schema
    store = {"persons": spark.createDataFrame([person("P1", None), person("P2")], schema)}
    for i in range(5):  # appends in a row keep the order of all rows before
        table, rejects = append_validated(store, "persons", spark.createDataFrame([person("P1"), person(f"N{i}")], schema))
        store["persons"] = table.checkpoint()
        assert [(r.tax_code, r.reason) for r in rejects.collect()] == [("P1", "duplicate")]
    codes = [r.tax_code for r in store["persons"].orderBy("_seq").collect()]
    assert sorted(codes[:2]) == ["P1", "P2"] and codes[2:] == [f"N{i}" for i in range(5)]


def test_a_sim_without_owner_keeps_its_phone(spark):
    d = dt.date(2024, 1, 1)
    sims = TABLES["active_sims"].schema
    store = {"persons": spark.createDataFrame([person("P2")], TABLES["persons"].schema),
             "active_sims": spark.createDataFrame([("S1", d, d, "31", 0, "GONE")], "sim_code string, activated_on date, expires_on date, phone string, credit int, tax_code string")
             .select(*(F.col(f.name).cast(f.dataType) for f in sims))}
    rows = [("S2", "31", "P2"), ("S2", "32", "P2"), ("S1", "33", "P2")]
    new = spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], "sim_code string, phone string, tax_code string, _seq long")
    table, rejects = append_validated(store, "active_sims", new)
    assert sorted((r.sim_code, r.phone) for r in table.collect()) == [("S1", "31"), ("S2", "32")]
    assert {r.reason for r in rejects.collect()} == {"duplicate"}


@pytest.mark.parametrize("table", ["persons", "employees", "contracts", "plans", "active_sims", "inactive_sims", "active_offers",
                                   "inactive_offers", "topups", "calls", "messages", "data_sessions"])
def test_a_table_appended_to_itself_adds_nothing(spark, sf0001, table):
    from simledger.sources.tables import read_table
    names = {t for t in ("persons", "employees", "plans", "active_sims")} | {table}
    store = {t: read_table(spark, sf0001, t, ordered=True) for t in names}
    keyed = " and ".join(f"{c} is not null" for k in UNIQUE_KEYS.get(table, [TABLES[table].key]) for c in k)
    after, rejects = append_validated(store, table, store[table].filter(keyed).limit(200))
    assert after.count() == store[table].count() and rejects.count() <= 200


def test_long_key_chains_settle(spark):
    n = 10_000
    chain = spark.createDataFrame([(i, i // 2, (i + 1) // 2) for i in range(n)], "_seq long, a long, b long")
    got = accept_first_come(chain, F.lit(True), [["a"], ["b"]]).filter("_accepted").collect()
    assert sorted(r._seq for r in got) == list(range(0, n, 2))


def test_declared_defaults(spark):
    row = apply_defaults(spark.createDataFrame([("3",)], "phone string"), "calls").first()
    assert (row.event_date, row.time_us) == (dt.date(2025, 2, 1), 43_200_000_000)
    plan = apply_defaults(spark.createDataFrame([("P",)], "plan_name string"), "plans").first()
    assert (plan.minute_quota, plan.message_quota, plan.data_quota) == (0, 0, 0)


def test_payers_and_staffing(spark):
    topups = spark.createDataFrame([("I", "1", 5), ("I", "1", 10), ("I", "2", 5), ("J", "1", 5)], "iban string, phone string, amount int")
    sims = spark.createDataFrame([("1", "A"), ("2", "C")], "phone string, tax_code string")
    holders = spark.createDataFrame([("I", "A"), ("I", "B"), ("I", "A")], "iban string, tax_code string")
    assert sorted(map(tuple, reports.topup_payers(topups, sims, holders).collect())) == [
        ("I", "1", 2, 15, False, True), ("I", "2", 1, 5, True, True), ("J", "1", 1, 5, None, None)]
    d = dt.date
    contracts = spark.createDataFrame([(d(2024, 1, 15), d(2024, 3, 1), "A", "director", 900, "S"), (d(2024, 12, 1), None, "B", None, 1000, "S")],
                                      "start_date date, end_date date, tax_code string, role string, salary int, site_code string")
    assert sorted(map(tuple, reports.site_staffing(contracts).collect())) == [
        ("S", d(2024, 2, 1), 1, 900, 1), *(("S", m, 1, 1000, 0) for m in (d(2024, 12, 1), d(2025, 1, 1), d(2025, 2, 1)))]


def test_stored_contracts_hold_in_any_order(spark):
    """A stored contract may break a rule by now, and its place in the table means nothing."""
    d = dt.date
    schema = TABLES["contracts"].schema
    employees = spark.createDataFrame([(i, e) for i, e in enumerate("ABC")], TABLES["employees"].schema)
    stored = [(d(2024, 1, 1), "A", "clerk", 700, None, "S"), (d(2023, 1, 1), "B", "clerk", 900, d(2023, 6, 1), "S"), (d(2022, 1, 1), "B", "clerk", 900, d(2023, 1, 1), "S")]
    new = [(d(2024, 5, 1), "A", "clerk", 900, None, "S"), (d(2022, 6, 1), "B", "clerk", 900, d(2022, 7, 1), "S"), (d(2023, 1, 1), "B", "clerk", 900, d(2023, 2, 1), "S"),
           (d(2024, 1, 1), "C", "clerk", 900, None, "S"), (d(2024, 1, 1), "C", "clerk", 900, None, "S"), (d(2024, 1, 1), "D", "clerk", 900, None, "S")]
    rows = spark.createDataFrame([(*r, i) for i, r in enumerate(new)], schema.add("_seq", "long"))
    for order in (1, -1):
        store = {"employees": employees, "contracts": spark.createDataFrame(stored[::order], TABLES["contracts"].schema)}
        table, rejects = append_validated(store, "contracts", rows)
        assert table.count() == 4
        assert sorted((r._seq, r.reason) for r in rejects.collect()) == [(0, "overlap"), (1, "overlap"), (2, "duplicate"), (4, "duplicate"), (5, "no_employee")]
