"""Monthly billing of phones: several months of events in one ordered pass over each phone.

What a month leaves to the next belongs to one phone: the credit of its SIMs and the allowances of
their offers. So a phone's events are rated month after month in the pass that rates them, and at
each month's end its due offers renew and its expired offers and SIMs leave, by the rules of the nightly cycle.
"""

from __future__ import annotations

import datetime as dt
import json

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from simledger.functions.columns import to_cents
from simledger.operators.rating import RATED, PhoneBook, PhoneLedger, pass_phones
from simledger.operators.renewal import ALLOWANCES, QUOTAS, RENEWAL_DAYS, after_renewal
from simledger.sources.tables import SEQ

ACCOUNT = T.StructType([T.StructField("month", T.DateType()), T.StructField("sim_code", T.StringType()), T.StructField("phone", T.StringType()),
                        *(T.StructField(c, T.LongType()) for c in ("opening_c", "topped_c", "charged_c", "fees_c", "closing_c")), T.StructField("archived", T.BooleanType())])
#: An offer that is still active after the last month.
OFFER = T.StructType([T.StructField("plan_name", T.StringType()), T.StructField("sim_code", T.StringType()),
                      *(T.StructField(c, T.LongType()) for c in ALLOWANCES), T.StructField("renews_on", T.DateType())])
BILLED = T.StructType([*RATED, T.StructField("account", ACCOUNT), T.StructField("offer", OFFER)])
_EPOCH = dt.date(1970, 1, 1)


class _MonthLedger(PhoneLedger):
    """A month's ledger, which also adds up the top-ups."""

    __slots__ = ("topped",)

    def __init__(self, credit: int):
        super().__init__(credit)
        self.topped = 0

    def topup(self, amount_cents: int):
        result = super().topup(amount_cents)
        self.topped += amount_cents if result[0] == "topup" else 0
        return result


class MonthlyBook(PhoneBook):
    """A phone's SIMs and offers through the months; ``months`` has each one's first day and the day of its closing cycle, as days since 1970.

    Events are charged to the phone's first active SIM in arrival order.
    """

    def __init__(self, months: list[tuple[int, int]]):
        super().__init__()
        self.months, self.at, self.phone, self.sims = months, 0, None, []
        self.accounts, self.offers = [], []

    def open(self, phone, credit, offers):
        self.phone, self.at, self.sims = phone, 0, json.loads(offers)
        for sim in self.sims:
            # Plan, SIM and allowances as a ledger has them, then what the month's end needs.
            sim["offers"] = [[o["plan_name"], sim["sim_code"], *(o.get(a) for a in ALLOWANCES), o] for o in sim.get("offers") or []]
            sim["offers"].sort(key=lambda o: o[0].encode("utf-8"))
        self._begin()

    def turn(self, date):
        while self.phone is not None and self.at + 1 < len(self.months) and date >= self.months[self.at + 1][0]:
            self._close()

    def leave(self):
        while self.phone is not None and self.at < len(self.months):
            self._close()
        self.offers += [(*o[:5], o[5].get("renews")) for sim in self.sims for o in sim["offers"]]
        self.phone, self.ledger, self.sims = None, None, []

    def _begin(self):
        self.ledger = None
        if self.sims:
            self.ledger = _MonthLedger(self.sims[0]["credit"])
            self.ledger.offers = self.sims[0]["offers"]

    def _close(self):
        """Account for the month, with the cycle at its end."""
        first, cycle = self.months[self.at]
        left = []
        for i, sim in enumerate(self.sims):
            opening = sim["credit"]
            used = sim["credit"] = self.ledger.credit if i == 0 else opening
            if i == 0:
                topped, charged = self.ledger.topped, opening + self.ledger.topped - used
            gone = sim.get("gone") is not None and sim["gone"] <= cycle
            if not gone:
                sim["offers"] = [o for o in sim["offers"] if o[5].get("gone") is None or o[5]["gone"] > cycle]
                self._renew(sim, cycle)
                left.append(sim)
            self.accounts.append((first, sim["sim_code"], self.phone, opening, topped, charged, used - sim["credit"], sim["credit"], gone))
        self.sims, self.at = left, self.at + 1
        self._begin()

    @staticmethod
    def _renew(sim: dict, cycle: int) -> None:
        for offer in sim["offers"]:
            terms = offer[5]
            if terms.get("renews") is None or terms["renews"] > cycle or terms.get("price") is None:
                continue
            credit = after_renewal(sim["credit"], terms["price"])
            offer[2:5] = [0, 0, 0] if credit is None else [terms.get(q) for q in QUOTAS]
            if credit is not None:
                sim["credit"], terms["renews"] = credit, cycle + RENEWAL_DAYS

    def rows(self):
        ready = []
        for name, kept in (("account", self.accounts), ("offer", self.offers)):
            if kept:
                schema = BILLED[name].dataType
                columns = [pa.array(values, pa.int32()).cast(pa.date32()) if isinstance(f.dataType, T.DateType) else pa.array(values, to_arrow_type(f.dataType))
                           for f, values in zip(schema, zip(*kept))]
                own = pa.StructArray.from_arrays(columns, names=schema.names)
                ready.append(pa.RecordBatch.from_arrays([own if f.name == name else pa.nulls(len(kept), to_arrow_type(f.dataType)) for f in BILLED], BILLED.names))
                kept.clear()
        return ready


def bill_phones(feeds: dict[str, DataFrame], sims: DataFrame, offers: DataFrame, plans: DataFrame, months: list[tuple[dt.date, dt.date]], rows: int) -> DataFrame:
    """Rated events of all ``months``, monthly accounts and the offers left, as rows of ``BILLED``.

    ``sims`` and ``offers`` have in ``_gone`` when they are archived, as ``lifecycle.expiry_date`` gives it. ``months``
    are pairs of first day and day of the closing cycle. ``rows`` is about how many events there are.
    """
    terms = plans.dropDuplicates(["plan_name"]).select("plan_name", *QUOTAS, (F.col("price").cast("long") * 100).alias("price"))
    held = (offers.join(terms, "plan_name", "left").groupBy("sim_code")
            .agg(F.collect_list(F.struct("plan_name", *ALLOWANCES, *QUOTAS, "price", F.unix_date("renews_on").alias("renews"), F.unix_date("_gone").alias("gone"))).alias("offers")))
    owned = F.struct(SEQ, "sim_code", to_cents("credit").alias("credit"), F.unix_date("_gone").alias("gone"), "offers")
    state = (sims.join(held, "sim_code", "left").groupBy("phone").agg(F.to_json(F.sort_array(F.collect_list(owned))).alias("_offers"))
             .select("phone", F.lit(None).cast("long").alias("_open_c"), "_offers"))
    days = [((first - _EPOCH).days, (cycle - _EPOCH).days) for first, cycle in months]
    return pass_phones(feeds, state, rows, lambda: MonthlyBook(days), BILLED)
