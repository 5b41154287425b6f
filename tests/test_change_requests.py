"""Change requests against a model that carries them out one by one on whole tables."""

import datetime as dt
from collections import Counter

import pytest

from simledger.catalog import AS_OF, TABLES
from simledger.operators import change_requests as C

import brute
from oracle import bag

OFFERS, USAGE = ("active_offers", "inactive_offers"), ("topups", "calls", "messages", "data_sessions")
#: What forbids deleting a parent, or changing its key.
FORBID = {("persons", "tax_code"): ("active_sims", "inactive_sims", "account_holders"), ("employees", "tax_code"): ("contracts", "degrees"),
          ("plans", "plan_name"): OFFERS, ("accounts", "iban"): ("account_holders", "topups"), ("sites", "site_code"): ("contracts", "store_stock"),
          ("phone_models", "model_name"): ("store_stock",), ("active_sims", "sim_code"): OFFERS, ("active_sims", "phone"): USAGE}


def carry_out(db, r, as_of):
    """(outcome, rows changed) of one request; changes ``db``."""
    table, column, old, new = r["table_name"], r["column_name"], r["old_key"], r["new_key"]
    having = lambda t, key: [x for x in db[t] if x[column] == key]
    if (table, column) not in FORBID or old is None or not having(table, old):
        return "unknown", 0
    rows, staff = having(table, old), having("employees", old) if table == "persons" else []
    if new is None and table == "active_sims":
        if any(x["activated_on"] is None or x["activated_on"] > as_of for x in rows):
            return "bad_dates", 0
        codes, phones = {x["sim_code"] for x in rows} - {None}, {x["phone"] for x in rows} - {None}
        if any(x["sim_code"] in codes for x in db["inactive_sims"]):
            return "duplicate", 0
        before = sum(map(len, db.values()))
        db[table] = [x for x in db[table] if x[column] != old]
        for t, key, gone in [(t, "sim_code", codes) for t in OFFERS] + [(t, "phone", phones) for t in USAGE]:
            db[t] = [x for x in db[t] if x[key] not in gone]
        changed = before - sum(map(len, db.values()))
        db["inactive_sims"] += [{k: x.get(k, as_of) for k in TABLES["inactive_sims"].names} for x in rows]
        return "done", changed
    forbid = list(FORBID[table, column])
    if staff:
        forbid += ["employees"] if new is None else FORBID["employees", "tax_code"]
    if any(having(t, old) for t in forbid):
        return "blocked", 0
    if new is None:
        db[table] = [x for x in db[table] if x[column] != old]
        return "done", len(rows)
    if having(table, new) or staff and having("employees", new):
        return "taken", 0
    if table == "employees" and not having("persons", new):
        return "no_person", 0
    for x in rows + staff:
        x[column] = new
    return "done", len(rows + staff)


def compare(moved, db, requests):
    want = [(r["request_id"], *carry_out(db, r, AS_OF)) for r in sorted(requests, key=lambda r: r["request_id"])]
    assert sorted(map(tuple, moved.outcomes.collect())) == want
    for table, df in moved.tables.items():
        assert bag(df.select(*TABLES[table].names).collect()) == bag([r[c] for c in TABLES[table].names] for r in db[table]), table
    return Counter(outcome for _, outcome, _ in want)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_requests_of_the_office(spark, data_dir, folder, tmp_path):
    path = f"{data_dir}/{folder}"
    records = brute.rows(path, "office_records")
    db = {t: [r for r in records if r["record_type"] == t] for t in C.SHOP_TABLES}
    db |= {t: brute.rows(path, t) for t in TABLES if t not in db}
    requests = [r | {"request_id": r["record_id"]} for r in records if r["record_type"] == "change_requests"]
    outcomes = C.run_apply_change_requests(spark, path, out=f"{tmp_path}/out")
    tables = {t: spark.read.parquet(f"{tmp_path}/out/{t}.parquet") for t in db}
    seen = compare(C.Moved(outcomes, tables), db, requests)
    assert seen["done"] and seen["blocked"]
    assert spark.read.parquet(f"{tmp_path}/out/refused").count() == seen.total() - seen["done"]


def test_each_request_sees_those_before(spark):
    """Made-up rows: chains of new keys, rows freed by deleted SIMs, repeated keys and nulls."""
    d = dt.date(2024, 1, 1)
    given = {
        "persons": [{"tax_code": c} for c in ("A", "B", "B", "C", "D", None)],
        "employees": [{"employee_id": i, "tax_code": c} for i, c in enumerate(("A", "C", "Z", None))],
        "degrees": [{"degree_id": 1, "tax_code": "C"}],
        "plans": [{"plan_name": p} for p in ("P", "Q")],
        "accounts": [{"iban": i} for i in ("I", "J", None)],
        "active_sims": [{"sim_code": s, "phone": p, "tax_code": "D", "activated_on": a} for s, p, a in (
            ("S1", "1", d), ("S2", "2", d), ("S2", "3", d), ("S4", "4", dt.date(2026, 1, 1)), ("S5", None, d), (None, "6", d), ("S7", "7", None))],
        "active_offers": [{"plan_name": "P", "sim_code": "S1"}, {"plan_name": "P", "sim_code": "S1"}, {"plan_name": "Q", "sim_code": "S9"}],
        "topups": [{"iban": "I", "phone": "1"}, {"iban": "J", "phone": "5"}, {"iban": None, "phone": None}],
        "calls": [{"phone": "6"}, {"phone": "8"}],
        "sites": [{"site_code": "X"}, {"site_code": "Y"}],
        "store_stock": [{"site_code": "X"}],
    }
    db = {t: [{c: None for c in spec.names} | r for r in given.get(t, [])] for t, spec in TABLES.items()}
    asked = [("persons", "tax_code", "A", "E"), ("persons", "tax_code", "B", "A"), ("employees", "tax_code", "E", "F"), ("employees", "tax_code", "E", "A"),
             ("persons", "tax_code", "E", None), ("persons", "tax_code", "C", "G"), ("persons", "tax_code", "A", "Z"), ("persons", "tax_code", "D", None),
             ("plans", "plan_name", "P", None), ("accounts", "iban", "I", "K"), ("active_sims", "sim_code", "S1", "S8"), ("active_sims", "phone", "1", None),
             ("plans", "plan_name", "P", "R"), ("plans", "plan_name", "Q", None), ("accounts", "iban", "I", "K"), ("accounts", "iban", "K", "K"),
             ("active_sims", "sim_code", "S2", "S1"), ("active_sims", "phone", "2", "8"), ("active_sims", "phone", "8", "9"), ("active_sims", "phone", "8", None),
             ("active_sims", "sim_code", "S1", None), ("active_sims", "phone", "4", None), ("active_sims", "phone", "6", None), ("active_sims", "sim_code", "S5", "S6"),
             ("active_sims", "phone", "7", None), ("active_sims", "sim_code", "S6", None), ("sites", "site_code", "Y", "X"), ("sites", "site_code", "X", "W"),
             ("sites", "site_code", "Y", None), ("sites", "address", "Y", None), (None, None, None, None), ("persons", "tax_code", None, "V"), ("nothing", "tax_code", "A", None)]
    requests = [dict(zip(("request_id", "table_name", "column_name", "old_key", "new_key"), (i * 10 - 50, *a))) for i, a in enumerate(asked)]
    frames = {t: spark.createDataFrame([tuple(r.values()) for r in rows], TABLES[t].schema) for t, rows in db.items()}
    moved = C.apply_change_requests(frames, spark.createDataFrame(
        [tuple(r.values()) for r in requests], "request_id long, table_name string, column_name string, old_key string, new_key string"))
    assert set(compare(moved, db, requests)) == {"done", "unknown", "blocked", "taken", "no_person", "bad_dates", "duplicate"}


def test_no_requests_change_nothing(spark):
    db = {t: spark.createDataFrame([], spec.schema) for t, spec in TABLES.items()}
    db["plans"] = spark.createDataFrame([("P", 1, 1, 1, 1)], TABLES["plans"].schema)
    none = spark.createDataFrame([], "request_id long, table_name string, column_name string, old_key string, new_key string")
    moved = C.apply_change_requests(db, none)
    assert moved.outcomes.isEmpty() and moved.tables["plans"].count() == 1
