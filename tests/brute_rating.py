"""A plain sequential rater over rows in file order, for checking the Spark jobs."""

from __future__ import annotations

from decimal import Decimal

from brute import rows

LIMIT = Decimal("9999.99")
KEYS = {"topup": ("iban", "phone", "event_date", "time_us"),
        "message": ("phone", "event_date", "time_us", "peer_phone", "status"),
        "call": ("phone", "event_date", "time_us", "peer_phone"),
        "data": ("phone", "event_date", "time_us")}
FEEDS = {"topup": "topups", "message": "messages", "call": "calls", "data": "data_sessions"}
ORDER = {"topup": 0, "message": 1, "call": 2, "data": 3}


def rate(path: str, kinds, row_order: bool = False):
    return rate_tables(rows(path, "active_sims"), rows(path, "active_offers"), {k: rows(path, FEEDS[k]) for k in kinds}, row_order)


def rate_tables(sims: list[dict], active_offers: list[dict], feeds: dict[str, list[dict]], row_order: bool = False):
    phone_sim = {}
    for s in sims:
        phone_sim.setdefault(s["phone"], s)
    credit = {p: s["credit"] for p, s in phone_sim.items()}
    sim_phone = {s["sim_code"]: p for p, s in phone_sim.items()}
    offers = {}
    for o in active_offers:
        p = sim_phone.get(o["sim_code"])
        if p is not None:
            offers.setdefault(p, []).append(o)
    for p in offers:
        offers[p].sort(key=lambda o: o["plan_name"].encode())
    events = []
    for kind, feed in feeds.items():
        seen = set()
        for i, r in enumerate(feed):
            k = tuple(r[c] for c in KEYS[kind])
            dup = None not in k and k in seen
            seen.add(k)
            events.append((kind, i, r, dup))
    if not row_order:
        events.sort(key=lambda e: (e[2]["event_date"], e[2]["time_us"], ORDER[e[0]], e[1]))
    out = []
    for kind, i, r, dup in events:
        p = r["phone"]
        res = {"kind": kind, "row": r, "plan_name": None, "cost": None, "credit_after": None, "left": None}
        if dup:
            res["outcome"] = "duplicate"
        elif p not in phone_sim:
            res["outcome"] = "no_sim"
        elif kind == "topup":
            if r["amount"] < 5:
                res["outcome"] = "bad_amount"
            elif credit[p] + r["amount"] > LIMIT:
                res["outcome"] = "overflow"
            else:
                credit[p] += r["amount"]
                res.update(outcome="topup", cost=-Decimal(r["amount"]), credit_after=credit[p])
        elif kind == "data":
            if r["data_used"] < 0:
                res["outcome"] = "bad_value"
            else:
                for o in offers.get(p, []):
                    if o["data_left"] is not None and o["data_left"] > r["data_used"]:
                        o["data_left"] -= r["data_used"]
                        res.update(outcome="offer", plan_name=o["plan_name"], cost=Decimal(0),
                                   credit_after=credit[p], left=o["data_left"])
                        break
                else:
                    res["outcome"] = "no_allowance"
        else:
            valid = ("sent", "received") if kind == "message" else ("incoming", "outgoing", "missed")
            if r["status"] not in valid:
                res["outcome"] = "bad_status"
            elif kind == "call" and not (0 <= r["duration_us"] <= 86_400_000_000):
                res["outcome"] = "bad_value"
            elif r["status"] not in ("sent", "outgoing"):
                res.update(outcome="free", cost=Decimal(0), credit_after=credit[p])
            else:
                field = "messages_left" if kind == "message" else "minutes_left"
                need = 1 if kind == "message" else r["duration_us"] // 60_000_000
                for o in offers.get(p, []):
                    ok = o[field] is not None and (o[field] > 0 if kind == "message" else o[field] >= need)
                    if ok:
                        o[field] -= need
                        res.update(outcome="offer", plan_name=o["plan_name"], cost=Decimal(0),
                                   credit_after=credit[p])
                        break
                else:
                    if r["cost"] is None:
                        res["outcome"] = "no_cost"
                    elif not (-LIMIT <= credit[p] - r["cost"] <= LIMIT):
                        res["outcome"] = "overflow"
                    else:
                        credit[p] -= r["cost"]
                        res.update(outcome="credit", cost=r["cost"], credit_after=credit[p])
        out.append(res)
    return out, credit, offers, phone_sim
