"""Reminders, plan advice, usage by holder and the shops' tables."""

import datetime as dt
from collections import Counter

import pytest

from simledger.operators import planning, retail

import brute as B
from oracle import assert_same, bag, duck

SCALES = ["sf0.01", "odd"]
LENGTHS = {"site_code": 10, "address": 100, "model_name": 40, "brand": 20, "product_code": 15}
OWN = {"sites": ("site_code", "address"), "phone_models": ("model_name", "brand", "description"), "store_stock": ("product_code", "price", "model_name", "site_code", "quantity")}
KEYS = {"sites": ("site_code",), "phone_models": ("model_name",), "store_stock": ("site_code", "product_code")}


@pytest.mark.parametrize("scale", SCALES)
def test_renewal_reminders(spark, data_dir, scale):
    path = f"{data_dir}/{scale}"
    rows = assert_same(planning.run_renewal_reminders(spark, path), duck(path), planning.RENEWAL_REMINDERS_SQL)
    assert rows or scale == "odd"


@pytest.mark.parametrize("scale", SCALES)
def test_usage_by_sim_holder(spark, data_dir, scale):
    path = f"{data_dir}/{scale}"
    assert assert_same(planning.run_usage_by_sim_holder(spark, path), duck(path), planning.USAGE_BY_SIM_HOLDER_SQL.format(path=path))


def test_plan_advice(spark):
    d = dt.date(2024, 3, 1)
    frame = lambda names, *rows: spark.createDataFrame(list(rows), names)
    sims = frame("sim_code string, phone string", ("busy", "1"), ("idle", "2"), ("heavy", "3"))
    offers = frame("plan_name string, sim_code string", ("L", "busy"), ("M", "busy"))
    plans = frame("plan_name string, minute_quota short, message_quota short, data_quota short, price short",
                  ("S", None, None, None, 5), ("M", 10, 2, 7, 8), ("N", 11, 2, 8, 9), ("L", 90, 90, 90, 20), ("K", 90, 90, 90, 20))
    minute = 60_000_000
    feeds = {
        "calls": frame("phone string, event_date date, duration_us long, status string", ("1", d, 5 * minute + 59_000_000, "outgoing"), ("1", d, 5 * minute, "outgoing"),
                       ("1", dt.date(2024, 4, 1), 9 * minute, "outgoing"), ("1", d, 99 * minute, "incoming")),
        "messages": frame("phone string, event_date date, status string", ("1", d, "sent"), ("1", d, "received")),
        "data_sessions": frame("phone string, event_date date, data_used short", ("1", dt.date(2024, 5, 1), 7), ("3", d, 90)),
    }
    got = planning.plan_advice(sims, offers, plans, feeds).collect()
    assert bag(got) == bag([("busy", 10, 1, 7, 28, "N", 9, 19), ("idle", 0, 0, 0, 0, "S", 5, -5), ("heavy", 0, 0, 90, 0, None, None, None)])


@pytest.mark.parametrize("scale", SCALES)
def test_shop_tables(spark, data_dir, scale):
    path = f"{data_dir}/{scale}"
    records, held, want = B.rows(path, "office_records"), {}, []
    for table, own in OWN.items():
        held[table] = set()
        for r in (r for r in records if r["record_type"] == table):
            key = tuple(r[c] for c in KEYS[table])
            if any(r[c] is None for c in own if c not in ("price", "description")):
                reason = "missing"
            elif any(B.longer(r[c], LENGTHS[c]) for c in own if c in LENGTHS):
                reason = "too_long"
            elif table == "store_stock" and r["quantity"] < 0:
                reason = "bad_value"
            elif table == "store_stock" and (r["site_code"],) not in held["sites"]:
                reason = "no_site"
            elif table == "store_stock" and (r["model_name"],) not in held["phone_models"]:
                reason = "no_model"
            else:
                reason = "duplicate" if key in held[table] else None
                held[table].add(key)
            want.append((table, *(r[c] if c in own else None for c in retail.COLUMNS), reason))
    got = retail.run_ingest_retail(spark, path).collect()
    assert bag(got) == bag(want) and len(Counter(r.reason for r in got)) > (scale == "sf0.01") * 3
