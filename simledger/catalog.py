"""Declared table catalogue of the prepaid-operator data model.

One declaration per table drives schema-on-read, defaults, the null, length,
range and enum audits, primary and unique keys, and foreign keys. Every job
in the library reads these declarations instead of restating them.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import types as T

# Reference date of the shipped snapshot: reports cover the calendar year before it.
AS_OF = dt.date(2025, 2, 1)
REPORT_YEAR = AS_OF.year - 1

# Money is numeric(6,2): at most 9999.99 in magnitude.
MONEY = T.DecimalType(6, 2)
MONEY_LIMIT_CENTS = 999_999
# A time of day or a duration, in microseconds, lies within one day.
DAY_MICROS = 86_400_000_000
MINUTE_MICROS = 60_000_000

# Enumerated values, compared exactly.
ROLES = ("clerk", "secretary", "director")
CALL_STATUSES = ("incoming", "outgoing", "missed")
MESSAGE_STATUSES = ("sent", "received")
DEGREE_LEVELS = ("diploma", "bachelor", "master")

# Minimum ages in years, and the day counts they stand for (days / 365.25 below the age).
CUSTOMER_MIN_AGE = 12
EMPLOYEE_MIN_AGE = 18


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    required: bool = True
    max_len: int | None = None
    min_value: int | None = None
    enum: tuple[str, ...] | None = None
    micros: bool = False  # a time of day or duration, checked against one day


@dataclass(frozen=True)
class Table:
    name: str
    columns: tuple[Column, ...]
    key: tuple[str, ...]
    unique: tuple[tuple[str, ...], ...] = ()
    # (child column, parent table, parent column)
    references: tuple[tuple[str, str, str], ...] = ()
    event: bool = False
    defaults: dict = field(default_factory=dict)

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.columns])

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)


def _s(name, n=None, required=True, enum=None):
    return Column(name, T.StringType(), required=required, max_len=n, enum=enum)


def _d(name, required=True):
    return Column(name, T.DateType(), required=required)


def _q(name, required=True, min_value=0):
    return Column(name, T.ShortType(), required=required, min_value=min_value)


def _us(name, required=True):
    return Column(name, T.LongType(), required=required, micros=True)


TABLES: dict[str, Table] = {}


def _add(t: Table) -> None:
    TABLES[t.name] = t


_add(Table(
    "persons",
    (_s("tax_code", 16), _s("first_name", 25), _s("last_name", 25), _s("address", 100), _d("birth_date")),
    key=("tax_code",),
))
_add(Table(
    "employees",
    (Column("employee_id", T.LongType()), _s("tax_code", 16)),
    key=("tax_code",),
    unique=(("employee_id",),),
    references=(("tax_code", "persons", "tax_code"),),
))
_add(Table(
    "contracts",
    (_d("start_date"), _s("tax_code", 16), _s("role", required=False, enum=ROLES),
     _q("salary", min_value=800), _d("end_date", required=False), _s("site_code", 10)),
    key=("start_date", "tax_code"),
    references=(("tax_code", "employees", "tax_code"),),
))
_add(Table(
    "plans",
    (_s("plan_name", 10), _q("minute_quota", required=False), _q("message_quota", required=False),
     _q("data_quota", required=False), _q("price")),
    key=("plan_name",),
    defaults={"minute_quota": ("int", 0), "message_quota": ("int", 0), "data_quota": ("int", 0)},
))
_add(Table(
    "active_sims",
    (_s("sim_code", 20), _d("activated_on"), _d("expires_on"), _s("phone", 10),
     Column("credit", MONEY), _s("tax_code", 16)),
    key=("sim_code",),
    unique=(("phone",),),
    references=(("tax_code", "persons", "tax_code"),),
    defaults={"activated_on": ("as_of", 0), "expires_on": ("as_of", 720), "credit": ("money", 0)},
))
_add(Table(
    "inactive_sims",
    (_s("sim_code", 20), _d("activated_on"), _d("deactivated_on"), _s("phone", 10), _s("tax_code", 16)),
    key=("sim_code",),
    references=(("tax_code", "persons", "tax_code"),),
))
_add(Table(
    "active_offers",
    (_s("plan_name", 10), _s("sim_code", 20), _q("minutes_left", required=False),
     _q("messages_left", required=False), _q("data_left", required=False),
     _d("activated_on"), _d("expires_on"), _d("renews_on")),
    key=("plan_name", "sim_code"),
    references=(("plan_name", "plans", "plan_name"), ("sim_code", "active_sims", "sim_code")),
    defaults={"minutes_left": ("int", 0), "messages_left": ("int", 0), "data_left": ("int", 0),
              "activated_on": ("as_of", 0), "expires_on": ("as_of", 720), "renews_on": ("as_of", 30)},
))
_add(Table(
    "inactive_offers",
    (_s("plan_name", 10), _s("sim_code", 20), _d("activated_on"), _d("deactivated_on")),
    key=("plan_name", "sim_code", "activated_on"),
    references=(("plan_name", "plans", "plan_name"), ("sim_code", "active_sims", "sim_code")),
    defaults={"deactivated_on": ("as_of", 0)},
))
_add(Table(
    "topups",
    (_s("iban", 27), _s("phone", 10), _d("event_date"), _us("time_us"), _q("amount", min_value=5)),
    key=("iban", "phone", "event_date", "time_us"),
    references=(("phone", "active_sims", "phone"),),
    event=True,
    defaults={"event_date": ("as_of", 0), "time_us": ("time", 0)},
))
_add(Table(
    "calls",
    (_s("phone", 10), _d("event_date"), _us("time_us"), _s("peer_phone", 10), _us("duration_us"),
     _s("status", enum=CALL_STATUSES), Column("cost", MONEY, required=False)),
    key=("phone", "event_date", "time_us", "peer_phone"),
    references=(("phone", "active_sims", "phone"),),
    event=True,
    defaults={"event_date": ("as_of", 0), "time_us": ("time", 0)},
))
_add(Table(
    "messages",
    (_s("phone", 10), _d("event_date"), _us("time_us"), _s("peer_phone", 10),
     _s("status", enum=MESSAGE_STATUSES), Column("cost", MONEY, required=False)),
    key=("phone", "event_date", "time_us", "peer_phone", "status"),
    references=(("phone", "active_sims", "phone"),),
    event=True,
    defaults={"event_date": ("as_of", 0), "time_us": ("time", 0)},
))
_add(Table(
    "data_sessions",
    (_s("phone", 10), _d("event_date"), _us("time_us"), _us("duration_us", required=False),
     _q("data_used")),
    key=("phone", "event_date", "time_us"),
    references=(("phone", "active_sims", "phone"),),
    event=True,
    defaults={"event_date": ("as_of", 0), "time_us": ("time", 0)},
))
# Staff degrees, bank accounts and the retail tables of the model.
_add(Table(
    "degrees",
    (Column("degree_id", T.LongType()), _s("institute", 40), _s("level", enum=DEGREE_LEVELS),
     _d("awarded_on", required=False), _s("faculty", 40, required=False), _s("tax_code", 16)),
    key=("degree_id",),
    references=(("tax_code", "employees", "tax_code"),),
))
_add(Table(
    "accounts",
    (_s("iban", 27), _s("account_number", 30), _s("bank", 40)),
    key=("iban",),
    unique=(("account_number",),),
))
_add(Table(
    "account_holders",
    (_s("iban", 27), _s("tax_code", 16), _s("city", 20)),
    key=("iban", "tax_code"),
    references=(("iban", "accounts", "iban"), ("tax_code", "persons", "tax_code")),
    defaults={"city": ("text", "Roma")},
))
_add(Table("sites", (_s("site_code", 10), _s("address", 100)), key=("site_code",)))
_add(Table(
    "phone_models",
    (_s("model_name", 40), _s("brand", 20), _s("description", required=False)),
    key=("model_name",),
))
_add(Table(
    "store_stock",
    (_s("product_code", 15), Column("price", MONEY, required=False), _s("model_name", 40),
     _s("site_code", 10), _q("quantity")),
    key=("site_code", "product_code"),
    references=(("site_code", "sites", "site_code"), ("model_name", "phone_models", "model_name")),
    defaults={"quantity": ("int", 0)},
))

# The twelve tables of a shipped snapshot, in dependency order (parents first).
SNAPSHOT_TABLES = (
    "persons", "employees", "contracts", "plans", "active_sims", "inactive_sims",
    "active_offers", "inactive_offers", "topups", "calls", "messages", "data_sessions",
)
USAGE_FEEDS = ("topups", "messages", "calls", "data_sessions")
