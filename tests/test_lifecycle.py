import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from simledger.operators import lifecycle as L

import brute as B
from oracle import bag

AS_OF = dt.date(2025, 2, 1)
SCALES = ["sf0.01", "odd"]
FEEDS = ("topups", "calls", "messages", "data_sessions")


def _offer_moves(path, targets):
    held = {(r["plan_name"], r["sim_code"], r["activated_on"]) for r in B.rows(path, "inactive_offers")}
    out = []
    for r in targets:
        if r["activated_on"] is None or r["activated_on"] > AS_OF:
            o = "bad_dates"
        elif (r["plan_name"], r["sim_code"], r["activated_on"]) in held:
            o = "duplicate"
        else:
            o = "archived"
        out.append((r["plan_name"], r["sim_code"], r["activated_on"], AS_OF, o))
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_expire_and_deactivate_offers(spark, data_dir, scale):
    path = f"{data_dir}/{scale}"
    offers = B.rows(path, "active_offers")
    exp = _offer_moves(path, [r for r in offers if r["expires_on"] <= AS_OF])
    assert bag(L.run_expire_offers(spark, path).collect()) == bag(exp)
    exp = _offer_moves(path, [r for r in offers if r["plan_name"] == "PROMO1"])
    assert bag(L.run_deactivate_offers(spark, path).collect()) == bag(exp)


def _sim_moves(path, targets):
    held = {r["sim_code"] for r in B.rows(path, "inactive_sims")}
    offers = Counter(r["sim_code"] for t in ("active_offers", "inactive_offers") for r in B.rows(path, t))
    usage = Counter(r["phone"] for t in FEEDS for r in B.rows(path, t))
    out = []
    for r in targets:
        o = ("bad_dates" if r["activated_on"] > AS_OF else "duplicate" if r["sim_code"] in held else "archived")
        a = o == "archived"
        out.append((r["sim_code"], r["phone"], o, offers[r["sim_code"]] if a else 0, usage[r["phone"]] if a else 0))
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_expire_and_deactivate_sims(spark, data_dir, scale):
    path = f"{data_dir}/{scale}"
    sims = B.rows(path, "active_sims")
    exp = _sim_moves(path, [r for r in sims if r["expires_on"] <= AS_OF])
    assert bag(L.run_expire_sims(spark, path).collect()) == bag(exp)
    owners = {r["tax_code"] for r in B.rows(path, "persons")}
    exp = _sim_moves(path, [r for r in sims if r["tax_code"] not in owners])
    assert bag(L.run_deactivate_sims(spark, path).collect()) == bag(exp)


@pytest.mark.parametrize("scale", SCALES)
def test_cascade_counts(spark, data_dir, scale):
    path = f"{data_dir}/{scale}"
    gone = [r for r in B.rows(path, "active_sims") if r["expires_on"] <= AS_OF]
    codes, phones = {r["sim_code"] for r in gone}, {r["phone"] for r in gone}
    exp = []
    for t in ("active_offers", "inactive_offers") + FEEDS:
        key, ks = ("sim_code", codes) if "offers" in t else ("phone", phones)
        rows = B.rows(path, t)
        n = sum(r[key] in ks for r in rows)
        exp.append((t, n, len(rows) - n))
    assert bag(L.run_cascade_sim_delete(spark, path).collect()) == bag(exp)


@pytest.mark.parametrize("scale", SCALES)
def test_find_blocked_changes(spark, data_dir, scale):
    path = f"{data_dir}/{scale}"
    young = {r["tax_code"] for r in B.rows(path, "persons") if B.too_young(r["birth_date"], AS_OF, 12)}
    exp = Counter()
    for t in ("employees", "active_sims", "inactive_sims"):
        for r in B.rows(path, t):
            if r["tax_code"] in young:
                exp[(r["tax_code"], t)] += 1
    assert bag(L.run_find_blocked_changes(spark, path).collect()) == bag([(k[0], k[1], v) for k, v in exp.items()])


def test_rekey_rules(spark):
    persons = spark.createDataFrame([("A",), ("B",), ("C",), ("D",)], "tax_code string")
    employees = spark.createDataFrame([(1, "A"), (2, "C")], "employee_id long, tax_code string")
    sims = spark.createDataFrame([("B",)], "tax_code string")
    db = {"persons": persons, "employees": employees, "active_sims": sims, "inactive_sims": sims.limit(0)}
    mapping = spark.createDataFrame([("A", "X"), ("B", "Y"), ("C", "D"), ("D", "Z")], "old_tax_code string, new_tax_code string")
    moved = L.rekey_persons(db, mapping)
    out = {r.old_tax_code: r.outcome for r in moved.outcomes.collect()}
    # D is itself moving away, so C may take it.
    assert out == {"A": "changed", "B": "blocked", "C": "changed", "D": "changed"}
    assert sorted(r.tax_code for r in moved.tables["employees"].collect()) == ["D", "X"]


@pytest.mark.parametrize("changes, refused", [
    ("A>B B>C", {"A", "B"}),                # C stays, so B is refused, and so is A
    ("A>B B>A", set()),                     # a swap
    ("A>B B>C C>A", set()),                 # a ring
    ("A>B B>C C>D D>E E>F F>G G>X", {"A", "B", "C", "D", "E", "F", "G"}),
    ("A>A B>A", {"A", "B"}),                # a code mapped to itself is not given up
    ("A>Y B>Y", {"A", "B"}),
])
def test_rekeying_keeps_codes_different(spark, changes, refused):
    pairs = [tuple(c.split(">")) for c in changes.split()]
    codes = spark.createDataFrame([(c,) for c in "ABCDEFGX"], "tax_code string")
    db = {"persons": codes, "employees": codes.limit(0), "active_sims": codes.limit(0), "inactive_sims": codes.limit(0)}
    moved = L.rekey_persons(db, spark.createDataFrame(pairs, "old_tax_code string, new_tax_code string"))
    assert {r.old_tax_code for r in moved.outcomes.collect() if r.outcome != "changed"} == refused
    assert moved.tables["persons"].distinct().count() == 8


def test_guards_follow_cascades(spark):
    frame = lambda names, *rows: spark.createDataFrame(list(rows), names)
    db = {"persons": frame("tax_code string", ("A",), ("B",), ("B",), ("C",)), "employees": frame("tax_code string", ("A",), ("C",)),
          "contracts": frame("tax_code string, site_code string", ("A", "S"), ("A", "S")), "active_sims": frame("sim_code string, phone string, tax_code string", ("1", "31", "B")),
          "active_offers": frame("sim_code string, plan_name string", ("1", "P")), "calls": frame("phone string", ("31",)), "sites": frame("site_code string", ("S",), ("T",)),
          "plans": frame("plan_name string", ("P",), ("Q",))}

    def blocked(parent, column, action):
        return bag(L.find_blocked_changes(db, parent, db[parent].select(column), action).collect())
    assert blocked("persons", "tax_code", "delete") == bag([("A", "employees", 1), ("C", "employees", 1), ("B", "active_sims", 1)])
    assert blocked("persons", "tax_code", "key_change") == bag([("A", "contracts", 2), ("B", "active_sims", 1)])
    assert blocked("active_sims", "sim_code", "delete") == bag([])
    assert blocked("active_sims", "sim_code", "key_change") == bag([("1", "active_offers", 1)])
    assert blocked("active_sims", "phone", "key_change") == bag([("31", "calls", 1)])
    assert blocked("plans", "plan_name", "delete") == bag([("P", "active_offers", 1)])
    assert blocked("sites", "site_code", "delete") == bag([("S", "contracts", 2)])
    with pytest.raises(ValueError):
        L.find_blocked_changes(db, "plans", db["plans"], "drop")
