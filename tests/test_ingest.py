import datetime as dt

import pytest

from simledger.operators import ingest as I

import brute as B
from oracle import bag

AS_OF = dt.date(2025, 2, 1)
SCALES = ["sf0.01", "odd"]


def _check(df, expected, cols):
    got = bag(df.select(*cols).collect())
    exp = bag([tuple(r[c] for c in cols) for r in expected])
    assert got == exp, (list((exp - got).items())[:3], list((got - exp).items())[:3])


@pytest.mark.parametrize("scale", SCALES)
def test_ingest_persons(spark, data_dir, scale):
    path = f"{data_dir}/{scale}"
    out = []
    for r in B.rows(path, "persons"):
        reason = None
        if any(r[c] is None for c in ("tax_code", "first_name", "last_name", "address", "birth_date")):
            reason = "missing"
        elif (B.longer(r["tax_code"], 16) or B.longer(r["first_name"], 25) or B.longer(r["last_name"], 25)
              or B.longer(r["address"], 100)):
            reason = "too_long"
        elif B.too_young(r["birth_date"], AS_OF, 12):
            reason = "too_young"
        out.append({**r, "reason": reason})
    B.first_come(out, [("tax_code",)])
    cols = ["tax_code", "first_name", "last_name", "address", "birth_date", "reason"]
    _check(I.run_ingest_persons(spark, path), out, cols)


@pytest.mark.parametrize("scale", SCALES)
def test_ingest_employees(spark, data_dir, scale):
    path = f"{data_dir}/{scale}"
    first_birth = {}
    for p in B.rows(path, "persons"):
        first_birth.setdefault(p["tax_code"], p["birth_date"])
    out = []
    for r in B.rows(path, "employees"):
        t = r["tax_code"]
        if r["employee_id"] is None or t is None:
            reason = "missing"
        elif B.longer(t, 16):
            reason = "too_long"
        elif t not in first_birth:
            reason = "no_person"
        elif B.too_young(first_birth[t], AS_OF, 18):
            reason = "too_young"
        else:
            reason = None
        out.append({**r, "reason": reason})
    B.first_come(out, [("employee_id",), ("tax_code",)])
    _check(I.run_ingest_employees(spark, path), out, ["employee_id", "tax_code", "reason"])


@pytest.mark.parametrize("scale", SCALES)
def test_ingest_sims(spark, data_dir, scale):
    path = f"{data_dir}/{scale}"
    owners = {p["tax_code"] for p in B.rows(path, "persons")}
    out = []
    for r in B.rows(path, "active_sims"):
        if any(v is None for v in r.values()):
            reason = "missing"
        elif B.longer(r["sim_code"], 20) or B.longer(r["phone"], 10) or B.longer(r["tax_code"], 16):
            reason = "too_long"
        elif r["activated_on"] > r["expires_on"]:
            reason = "bad_dates"
        elif r["tax_code"] not in owners:
            reason = "no_owner"
        else:
            reason = None
        out.append({**r, "reason": reason})
    B.first_come(out, [("sim_code",), ("phone",)])
    cols = ["sim_code", "activated_on", "expires_on", "phone", "credit", "tax_code", "reason"]
    _check(I.run_ingest_sims(spark, path), out, cols)


@pytest.mark.parametrize("scale", SCALES)
def test_ingest_offers_and_plans(spark, data_dir, scale):
    path = f"{data_dir}/{scale}"
    plans = B.rows(path, "plans")
    out = []
    for r in plans:
        if r["plan_name"] is None or r["price"] is None:
            reason = "missing"
        elif B.longer(r["plan_name"], 10):
            reason = "too_long"
        elif any(r[c] is not None and r[c] < 0 for c in ("minute_quota", "message_quota", "data_quota", "price")):
            reason = "bad_value"
        else:
            reason = None
        out.append({**r, "reason": reason})
    B.first_come(out, [("plan_name",)])
    _check(I.run_ingest_plans(spark, path), out, list(out[0].keys()))

    names = {p["plan_name"] for p in plans}
    sims = {s["sim_code"] for s in B.rows(path, "active_sims")}
    out = []
    for r in B.rows(path, "active_offers"):
        if any(r[c] is None for c in ("plan_name", "sim_code", "activated_on", "expires_on", "renews_on")):
            reason = "missing"
        elif (any(r[c] is not None and r[c] < 0 for c in ("minutes_left", "messages_left", "data_left"))
              or B.longer(r["plan_name"], 10) or B.longer(r["sim_code"], 20)):
            reason = "bad_value"
        elif r["activated_on"] > r["expires_on"]:
            reason = "bad_dates"
        elif r["plan_name"] not in names:
            reason = "no_plan"
        elif r["sim_code"] not in sims:
            reason = "no_sim"
        else:
            reason = None
        out.append({**r, "reason": reason})
    B.first_come(out, [("plan_name", "sim_code")])
    _check(I.run_ingest_offers(spark, path), out, list(out[0].keys()))


def _conflict(ns, ne, os_, oe):
    if ne is None and oe is None:
        return True
    if ne is None:
        return oe > ns
    if oe is None:
        return os_ < ns
    return os_ < ns < oe or os_ < ne < oe or (ns < os_ and ne > oe)


@pytest.mark.parametrize("scale", SCALES)
def test_ingest_contracts(spark, data_dir, scale):
    path = f"{data_dir}/{scale}"
    emps = {e["tax_code"] for e in B.rows(path, "employees")}
    kept = {}
    out = []
    for r in B.rows(path, "contracts"):
        s, t, e = r["start_date"], r["tax_code"], r["end_date"]
        if any(r[c] is None for c in ("start_date", "tax_code", "salary", "site_code")):
            reason = "missing"
        elif r["salary"] < 800 or (r["role"] is not None and r["role"] not in ("clerk", "secretary", "director")):
            reason = "bad_value"
        elif e is not None and e < s:
            reason = "bad_dates"
        elif t not in emps:
            reason = "no_employee"
        elif any(os_ == s for os_, _ in kept.get(t, [])):
            reason = "duplicate"
        elif any(_conflict(s, e, os_, oe) for os_, oe in kept.get(t, [])):
            reason = "overlap"
        else:
            reason = None
            kept.setdefault(t, []).append((s, e))
        out.append({**r, "reason": reason})
    _check(I.run_ingest_contracts(spark, path), out, list(out[0].keys()))


@pytest.mark.parametrize("scale", SCALES)
def test_ingest_archives(spark, data_dir, scale):
    path = f"{data_dir}/{scale}"
    owners = {p["tax_code"] for p in B.rows(path, "persons")}
    names = {p["plan_name"] for p in B.rows(path, "plans")}
    sims = {s["sim_code"] for s in B.rows(path, "active_sims")}
    def bad(r):
        return r["deactivated_on"] < r["activated_on"] or r["deactivated_on"] > AS_OF

    out = []
    lab = []
    for r in B.rows(path, "inactive_sims"):
        reason = ("missing" if any(v is None for v in r.values()) else "bad_dates" if bad(r)
                  else "no_owner" if r["tax_code"] not in owners else None)
        lab.append({**r, "reason": reason})
    for r in B.first_come(lab, [("sim_code",)]):
        out.append({"table_name": "inactive_sims", "plan_name": None, **r})
    lab = []
    for r in B.rows(path, "inactive_offers"):
        reason = ("missing" if any(v is None for v in r.values()) else "bad_dates" if bad(r)
                  else "no_plan" if r["plan_name"] not in names else "no_sim" if r["sim_code"] not in sims else None)
        lab.append({**r, "reason": reason})
    for r in B.first_come(lab, [("plan_name", "sim_code", "activated_on")]):
        out.append({"table_name": "inactive_offers", **r})
    cols = ["table_name", "sim_code", "plan_name", "activated_on", "deactivated_on", "reason"]
    _check(I.run_ingest_archives(spark, path), out, cols)


KEYS = {"topups": ("iban", "phone", "event_date", "time_us"), "calls": ("phone", "event_date", "time_us", "peer_phone"),
        "messages": ("phone", "event_date", "time_us", "peer_phone", "status"),
        "data_sessions": ("phone", "event_date", "time_us")}
REQUIRED = {"topups": ("iban", "phone", "event_date", "time_us", "amount"),
            "calls": ("phone", "event_date", "time_us", "peer_phone", "duration_us", "status"),
            "messages": ("phone", "event_date", "time_us", "peer_phone", "status"),
            "data_sessions": ("phone", "event_date", "time_us", "data_used")}
KIND = {"topups": "topup", "calls": "call", "messages": "message", "data_sessions": "data"}
DAY = 86_400_000_000


@pytest.mark.parametrize("scale", SCALES)
def test_ingest_usage_feeds(spark, data_dir, scale):
    path = f"{data_dir}/{scale}"
    phones = {s["phone"] for s in B.rows(path, "active_sims")}
    out = []
    for feed in KEYS:
        seen = set()
        for r in B.rows(path, feed):
            k = tuple(r[c] for c in KEYS[feed])
            dup = None not in k and k in seen
            seen.add(k)
            rng = [r[c] for c in ("time_us", "duration_us") if c in r and r[c] is not None]
            if dup:
                reason = "duplicate"
            elif any(r[c] is None for c in REQUIRED[feed]):
                reason = "missing"
            elif any(B.longer(r.get(c), n) for c, n in (("phone", 10), ("peer_phone", 10), ("iban", 27))):
                reason = "too_long"
            elif (any(v < 0 or v > DAY for v in rng) or (feed == "topups" and r["amount"] < 5)
                  or (feed == "data_sessions" and r["data_used"] < 0)):
                reason = "out_of_range"
            elif feed == "calls" and r["status"] not in ("incoming", "outgoing", "missed"):
                reason = "bad_status"
            elif feed == "messages" and r["status"] not in ("sent", "received"):
                reason = "bad_status"
            elif r["phone"] not in phones:
                reason = "no_sim"
            else:
                reason = None
            out.append({"kind": KIND[feed], "phone": r["phone"], "event_date": r["event_date"],
                        "time_us": r["time_us"], "reason": reason})
    _check(I.run_ingest_usage_feeds(spark, path), out, ["kind", "phone", "event_date", "time_us", "reason"])


def test_apply_defaults(spark, sf0001):
    sims = I.read_table(spark, sf0001, "active_sims").select("sim_code", "phone", "tax_code")
    out = I.apply_defaults(sims, "active_sims", AS_OF).collect()
    assert out and all(r.activated_on == AS_OF and r.expires_on == dt.date(2027, 1, 22) and float(r.credit) == 0
                       for r in out)
    req = spark.createDataFrame([("S", "P", None, None)], "sim_code string, phone string, tax_code string, credit decimal(6,2)")
    row = I.apply_defaults(req, "active_sims").collect()[0]
    assert row.credit is None and row.activated_on == AS_OF


@pytest.mark.parametrize("scale", SCALES)
def test_assign_serial_ids(spark, data_dir, scale):
    path = f"{data_dir}/{scale}"
    emps = B.rows(path, "employees")
    employed = {e["tax_code"] for e in emps}
    top = max((e["employee_id"] for e in emps if e["employee_id"] is not None), default=0)
    hires = []
    for p in B.rows(path, "persons"):
        t = p["tax_code"]
        if t is not None and t not in employed and t not in hires:
            hires.append(t)
    exp = [{"tax_code": t, "employee_id": top + i + 1} for i, t in enumerate(hires)]
    persons = I.read_table(spark, path, "persons", ordered=True)
    employees = I.read_table(spark, path, "employees")
    _check(I.assign_serial_ids(I.new_hires(persons, employees), employees), exp, ["tax_code", "employee_id"])


@pytest.mark.parametrize("scale", SCALES)
def test_ingest_degrees(spark, data_dir, scale):
    path = f"{data_dir}/{scale}"
    staff = {r["tax_code"] for r in B.rows(path, "employees")}
    out = []
    for r in B.rows(path, "degrees"):
        reason = None
        if any(r[c] is None for c in ("degree_id", "institute", "level", "tax_code")):
            reason = "missing"
        elif B.longer(r["institute"], 40) or B.longer(r["faculty"], 40) or B.longer(r["tax_code"], 16):
            reason = "too_long"
        elif r["level"] not in ("diploma", "bachelor", "master"):
            reason = "bad_level"
        elif r["level"] == "diploma" and r["faculty"] is not None:
            reason = "bad_faculty"
        elif r["tax_code"] not in staff:
            reason = "no_employee"
        out.append({**r, "reason": reason})
    B.first_come(out, [("degree_id",)])
    _check(I.run_ingest_degrees(spark, path), out, ["degree_id", "institute", "level", "awarded_on", "faculty", "tax_code", "reason"])


@pytest.mark.parametrize("scale", SCALES)
def test_ingest_accounts(spark, data_dir, scale):
    path = f"{data_dir}/{scale}"
    accounts, holders = [], []
    for r in B.rows(path, "accounts"):
        missing = any(v is None for v in r.values())
        long = B.longer(r["iban"], 27) or B.longer(r["account_number"], 30) or B.longer(r["bank"], 40)
        accounts.append({**r, "reason": "missing" if missing else "too_long" if long else None})
    B.first_come(accounts, [("iban",), ("account_number",)])
    known = {r["iban"] for r in accounts if r["reason"] is None}
    people = {r["tax_code"] for r in B.rows(path, "persons")}
    for r in B.rows(path, "account_holders"):
        reason = None
        if any(v is None for v in r.values()):
            reason = "missing"
        elif B.longer(r["iban"], 27) or B.longer(r["tax_code"], 16) or B.longer(r["city"], 20):
            reason = "too_long"
        elif r["iban"] not in known:
            reason = "no_account"
        elif r["tax_code"] not in people:
            reason = "no_person"
        holders.append({**r, "reason": reason})
    B.first_come(holders, [("iban", "tax_code")])
    cols = ["table_name", "iban", "account_number", "bank", "tax_code", "city", "reason"]
    blank = dict.fromkeys(cols)
    expected = [{**blank, **r, "table_name": t} for t, rows in (("accounts", accounts), ("account_holders", holders)) for r in rows]
    _check(I.run_ingest_accounts(spark, path), expected, cols)


def test_fill_defaults_keeps_given_columns(spark, tmp_path):
    plans = spark.createDataFrame([("A", 5, None), ("B", 7, 3)], "plan_name string, price smallint, data_quota smallint")
    got = {tuple(r) for r in I.fill_defaults({"plans": plans}, str(tmp_path / "new")).collect()}
    assert got == {("plans", "minute_quota", "0", 2), ("plans", "message_quota", "0", 2)}
    stored = spark.read.parquet(str(tmp_path / "new" / "plans.parquet"))
    assert sorted(tuple(r) for r in stored.select("plan_name", "minute_quota", "price").collect()) == [("A", 0, 5), ("B", 0, 7)]
    assert stored.filter("data_quota IS NULL").count() == 1


def test_fill_defaults_of_events(spark, tmp_path):
    calls = spark.createDataFrame([("1", "2", 5, "missed")], "phone string, peer_phone string, duration_us long, status string")
    got = {tuple(r) for r in I.fill_defaults({"calls": calls}, str(tmp_path / "new"), AS_OF, 7).collect()}
    assert got == {("calls", "event_date", "2025-02-01", 1), ("calls", "time_us", "7", 1)}
